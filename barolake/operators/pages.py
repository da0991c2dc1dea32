"""Validate history service pages, extract their records and follow their pagination cursors.

A page is valid if its status is 200 and its body is a JSON object whose ``list`` holds only
objects with an integer ``dt``.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    count,
    countDistinct,
    count_if,
    expr,
    from_json,
    isnotnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from barolake.functions.columns import evaluate_once, alias_columns
from barolake.functions.json_text import (
    add_fields,
    nullify_strings,
    extract_number,
    parse_strictly,
    parsed_value,
)
from barolake.functions.keys import batch_path
from barolake.functions.times import zoned_day
from barolake.operators.joins import join_aggregate, aggregate_with_single_shuffle
from barolake.operators.progress import SERIES
from barolake.operators.raw_files import RECORD_TIMES_SCHEMA, times_if_complete
from barolake.operators.records import max_row_per_key
from barolake.runs import DEFAULT_SOURCE_NAME, Run
from barolake.schemas import FEED_READINGS_SCHEMAS, WEATHER

SERIES_KEY = ["endpoint", "lat", "lon"]
CALL_KEY = [*SERIES_KEY, "start_dt"]

# Skew threshold: a page holds dozens of records, so this many pages would overload a single task.
HOT_SERIES_PAGES = 2_000


def is_valid_page() -> Column:
    """Return whether a page passed :func:`validate_pages`."""
    return isnotnull("times")


def validate_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``outcome`` and, if it is valid, the ``times`` of its records."""
    parse_result = parse_strictly(
        expr("if(http_status = 200, body, NULL)"),
        f"struct<list: {RECORD_TIMES_SCHEMA}>",
    )
    outcome = """
        CASE WHEN http_status IS NULL THEN 'no_response'
             WHEN http_status != 200 THEN 'http_error'
             WHEN times IS NULL THEN 'bad_body'
             WHEN array_size(times) = 0 THEN 'empty'
             ELSE 'ok' END
    """
    return (
        pages.withColumn("attempt", evaluate_once(parse_result))
        .withColumn("times", times_if_complete(parsed_value(col("attempt"))["list"]))
        .withColumn("outcome", expr(outcome))
        .drop("attempt")
    )


def explode_page_records(validated: DataFrame) -> DataFrame:
    """Explode valid pages into one row per record, with its ``position``, ``dt`` and ``record`` JSON."""
    records = when(is_valid_page(), from_json("body", "list array<string>")["list"])
    zipped = arrays_zip(col("times").alias("dt"), records.alias("record"))
    page_columns = validated.drop("body", "times").columns
    return validated.select(
        *page_columns, posexplode(zipped).alias("position", "timed")
    ).select(*page_columns, "position", "timed.*")


def with_recovered_flag(
    validated: DataFrame, call_key: Sequence[str] = CALL_KEY
) -> DataFrame:
    """Drop the response bodies and flag failed calls as ``recovered`` if a later retry succeeded."""
    calls = validated.withColumns(
        {"records": array_size("times"), "sound": is_valid_page()}
    ).drop("body", "times")
    latest_valid = calls.groupBy(*call_key).agg(
        expr("max(if(sound, page_id, NULL)) AS last_sound")
    )
    is_recovered = expr("NOT sound AND coalesce(last_sound > page_id, false)")
    return (
        join_aggregate(calls, latest_valid, call_key)
        .withColumn("recovered", is_recovered)
        .drop("last_sound")
    )


def find_unrecovered_calls(validated: DataFrame) -> DataFrame:
    """Return the failed calls that had no successful retry, with their request columns."""
    failed = with_recovered_flag(validated, ["location", *CALL_KEY]).filter(
        "NOT sound AND NOT recovered"
    )
    request_columns = "location", "from_dt", "end_dt"
    return failed.select(
        *request_columns, *CALL_KEY, "page_id", "http_status", "outcome"
    )


def audit_responses(validated: DataFrame) -> DataFrame:
    """Count calls, distinct coordinates, records and recovered failures per endpoint and outcome."""
    return (
        with_recovered_flag(validated)
        .groupBy("endpoint", "outcome")
        .agg(
            count("*").alias("calls"),
            countDistinct("lat", "lon").alias("places"),
            expr("sum(coalesce(records, 0)) AS records"),
            count_if("recovered").alias("recovered"),
        )
    )


def follow_cursors(
    validated: DataFrame, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the calls reached by paginating from ``from_dt`` to ``end_dt``, numbered per ``series_key``.

    Each call uses its latest valid page, and the next call starts one second after that page's
    latest record. Pagination stops past ``end_dt``, on a page with no new records, or on a call
    without a valid page, which is returned with ``sound`` set to false.

    The cursor only moves forward, so one pass in ``start_dt`` order is enough, with only the cursor
    and a count as state. Each series has at most one call per second of the range.
    """
    has_new_records = "exists(times, dt -> dt BETWEEN start_dt AND end_dt)"
    calls = validated.filter("start_dt BETWEEN from_dt AND end_dt").select(
        *series_key,
        "start_dt",
        "from_dt",
        is_valid_page().alias("sound"),
        "page_id",
        expr(
            f"if({has_new_records}, least(array_max(times), end_dt) + 1, NULL) AS next_dt"
        ),
    )

    def assign_page_numbers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, cursor, page_count = None, None, 0
        for batch in batches:
            page_numbers = []
            columns = (
                batch.select(["from_dt", "start_dt", "next_dt", *series_key])
                .to_pydict()
                .values()
            )
            for from_dt, start_dt, next_dt, *key in zip(*columns, strict=True):
                if key != current_key:
                    current_key, cursor, page_count = key, from_dt, 0
                matches_cursor = start_dt == cursor
                if matches_cursor:
                    cursor, page_count = next_dt, page_count + 1
                page_numbers.append(page_count if matches_cursor else None)
            yield batch.append_column("page_number", pa.array(page_numbers, pa.int32()))

    responses = max_row_per_key(calls, [*series_key, "start_dt"], ["sound", "page_id"])
    schema = StructType([*responses.schema.toNullable()]).add("page_number", "integer")
    sorted_responses = responses.repartition(*series_key).sortWithinPartitions(
        *series_key, "start_dt"
    )
    numbered = sorted_responses.mapInArrow(assign_page_numbers, schema).filter(
        "page_number IS NOT NULL"
    )
    return numbered.select(*series_key, "page_id", "page_number", "sound")


def extract_paged_readings(
    validated: DataFrame, calls: DataFrame, end_dt: int
) -> DataFrame:
    """Extract one reading per page and ``dt`` for the ``calls`` returned by :func:`follow_cursors`.

    The reading is the temperature for the weather endpoint, and the air quality index otherwise.
    """
    numbered = validated.join(calls.select("page_id", "page_number"), "page_id")
    reading = when(
        col("endpoint") == WEATHER, extract_number("record", "main", "temp")
    ).otherwise(extract_number("record", "main", "aqi"))
    return (
        explode_page_records(numbered)
        .filter(f"dt BETWEEN start_dt AND {end_dt}")
        .groupBy(*SERIES_KEY, "page_id", "page_number", "dt")
        .agg(max_by(reading, "position").alias("reading"))
    )


def build_raw_batches(
    validated: DataFrame, run: Run, source: str = DEFAULT_SOURCE_NAME, zone: str = "UTC"
) -> DataFrame:
    """Prepare the requested records for the raw layer by adding lineage fields and a batch path.

    Records are deduplicated per series and ``dt``, keeping the latest call, then the last position.
    String-valued measures become null, since staged text cannot distinguish them from numbers.
    Whole pages are partitioned by series, so joining the records on their series needs no shuffle.
    """

    def deduplicate_records(pages: DataFrame) -> DataFrame:
        records = (
            explode_page_records(pages)
            .filter("dt BETWEEN from_dt AND end_dt")
            .select(*SERIES, "dt", "page_id", "position", "record")
        )
        return max_row_per_key(records, [*SERIES, "dt"], ["page_id", "position"])

    lineage = alias_columns(
        source=lit(source),
        ingestion_id=lit(run.id),
        ingested_at=lit(run.started_at.isoformat()),
    )
    latest = aggregate_with_single_shuffle(
        validated, SERIES, deduplicate_records, HOT_SERIES_PAGES
    )
    return latest.select(
        col("endpoint").alias("feed"),
        batch_path("endpoint", zoned_day("dt", zone), "location").alias("path"),
        "location",
        "dt",
        add_fields(
            nullify_strings("record", _get_measure_keys()), struct(*lineage)
        ).alias("record"),
    )


def _get_measure_keys() -> dict[str, list[str]]:
    """Return the JSON keys of all feeds' measures, grouped by parent object."""
    keys = defaultdict(list)
    for schema in FEED_READINGS_SCHEMAS.values():
        for field in StructType.fromDDL(schema):
            if isinstance(field.dataType, StructType):
                keys[field.name] += field.dataType.names
    return keys
