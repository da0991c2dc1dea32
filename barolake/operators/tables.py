"""Schema-agnostic operations on flat tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    countDistinct,
    explode,
    lit,
    map_from_arrays,
)

from barolake.functions.casts import text_to_double
from barolake.functions.columns import alias_columns, quoted

# Metadata key that stores the original name of a renamed column.
TRUE_NAME = "true_name"


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null and keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def cast_columns_to_string(df: DataFrame) -> DataFrame:
    """Cast every column of a flat table to string, so that type changes cannot break a load."""
    return df.selectExpr(
        *(f"string({name}) AS {name}" for name in map(quoted, df.columns))
    )


def with_optional_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any missing ``columns`` as null string columns."""
    existing = set(df.columns)
    missing = {
        name: lit(None).cast("string") for name in columns if name not in existing
    }
    return df.withColumns(missing) if missing else df


def unpivot_non_null(
    df: DataFrame, values: Sequence[str], *ids: Column | str
) -> DataFrame:
    """Unpivot the string columns ``values`` into (ids, column_name, value) rows, dropping nulls."""
    return _unpivot(df, values, *ids).filter("value IS NOT NULL")


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute row, non-null and distinct counts per string column, omitting all-null columns."""
    unpivoted = union_by_name(
        _unpivot(df, df.columns, lit(name).alias("table_name"))
        for name, df in tables.items()
    )
    return (
        unpivoted.groupBy("table_name", "column_name")
        .agg(
            count("*").alias("table_rows"),
            count("value").alias("filled"),
            countDistinct("value").alias("distinct_values"),
        )
        .filter("filled > 0")
    )


def sum_columns(df: DataFrame, *group_by: Column) -> DataFrame:
    """Compute the row count, non-null count and sum per group and string column.

    A column is omitted for groups in which it is entirely null.
    """
    unpivoted = _unpivot(df, df.columns, *group_by)
    totals = alias_columns(
        rows=count("*"), filled=count("value"), total=F.sum(text_to_double("value"))
    )
    return (
        unpivoted.groupBy(*unpivoted.drop("value").columns)
        .agg(*totals)
        .filter("filled > 0")
    )


def _unpivot(df: DataFrame, values: Sequence[str], *ids: Column | str) -> DataFrame:
    original_names = [df.schema[name].metadata.get(TRUE_NAME, name) for name in values]
    values_by_name = map_from_arrays(lit(original_names), array(*map(quoted, values)))
    entries = explode(values_by_name.cast("map<string, string>"))
    return df.select(*ids, entries.alias("column_name", "value"))
