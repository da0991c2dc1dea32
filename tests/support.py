"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession

from barolake.schemas import TABLE_SCHEMAS


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sort_nulls_first(map(tuple, selected_df.collect()))


def sort_nulls_first(tuples: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order with nulls first."""
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows its jobs read from files; a cached batch counts as one."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex
    context.setJobGroup(job_group, "counted", False)
    try:
        action()
    finally:
        context.clearJobGroup()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    return sum(context.statusStore().lastStageAttempt(n).inputRecords() for n in stages)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a dataset and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert ``df`` matches the query's columns and unordered rows, with tolerance for doubles."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    double_mask = [dtype == "double" for _, dtype in df.dtypes]
    assert_same_rows(list(map(tuple, df.collect())), expected, double_mask)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], double_mask: Sequence[bool]
) -> None:
    """Assert equal rows in any order, with a tolerance on columns flagged in ``double_mask``."""

    def sort_key(row: tuple) -> list:
        exact = [
            value
            for value, is_double in zip(row, double_mask, strict=True)
            if not is_double
        ]
        rounded = [
            value and round(value, 6)
            for value, is_double in zip(row, double_mask)
            if is_double
        ]
        return [(value is not None, value) for value in exact + rounded]

    def values_match(left, right, is_double: bool) -> bool:
        if is_double and left is not None and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    assert len(actual) == len(expected)
    sorted_sides = (sorted(side, key=sort_key) for side in (actual, expected))
    for left, right in zip(*sorted_sides, strict=True):
        assert left == right or all(
            map(values_match, left, right, double_mask)
        ), f"{left} != {right}"
