"""Track ingestion progress per endpoint and location: the last saved day and any failed range.

``failed_dt`` is the cursor of the earliest failed call that has not been recovered, and
``failed_until`` is the end of the range that it should have loaded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, date_add, expr, lit, sort_array

from barolake.functions.columns import alias_columns
from barolake.functions.keys import extract_day_folder, extract_location
from barolake.functions.times import parse_day
from barolake.operators.tables import union_by_name
from barolake.session import empty

SERIES = ["endpoint", "location"]

PROGRESS_SCHEMA = """
    endpoint string, location string, last_day date, failed_dt bigint, failed_until bigint
"""
# A request from ``start_dt`` to ``end_dt`` in epoch seconds, and the cursor where it failed, if any.
FETCH_SCHEMA = (
    "endpoint string, location string, start_dt bigint, end_dt bigint, broke_at bigint"
)


def advance_progress(
    progress: DataFrame, records: DataFrame, fetches: DataFrame | None = None
) -> DataFrame:
    """Return ``progress`` updated with the saved raw ``records`` and at most one fetch per series."""
    batches = records.filter("dt IS NOT NULL").select("feed", "path").distinct()
    day = parse_day(extract_day_folder("path"))
    saved = batches.select(
        *alias_columns(endpoint="feed", location=extract_location("path"), last_day=day)
    )
    if fetches is None:
        fetches = empty(progress.sparkSession, FETCH_SCHEMA)
    combined = union_by_name([progress, saved, fetches])
    max_columns = (F.max(name).alias(name) for name in combined.drop(*SERIES).columns)
    remaining_gap_start = """
        CASE WHEN (failed_dt BETWEEN start_dt AND end_dt) IS NOT TRUE THEN failed_dt
             WHEN end_dt < failed_until THEN end_dt + 1 END
    """
    failed_until = "greatest(nvl2(missing, failed_until, NULL), nvl2(broke_at, end_dt, NULL)) failed_until"
    return (
        combined.groupBy(*SERIES)
        .agg(*max_columns)
        .withColumn("missing", expr(remaining_gap_start))
        .selectExpr(
            *SERIES, "last_day", "least(missing, broke_at) AS failed_dt", failed_until
        )
    )


def get_earliest_resume_points(progress_tables: list[DataFrame]) -> DataFrame:
    """Return each series' earliest ``resume_day`` and ``failed_dt`` across all stores."""
    combined = union_by_name(
        progress.withColumn("store", lit(index))
        for index, progress in enumerate(progress_tables)
    )
    last_days = (
        expr(f"max(if(store = {n}, last_day, NULL))")
        for n in range(len(progress_tables))
    )
    # Nulls sort first, so the result is null if any store has no saved data for the series.
    last_day = sort_array(array(*last_days))[0]
    return combined.groupBy(*SERIES).agg(
        date_add(last_day, 1).alias("resume_day"),
        *alias_columns(
            failed_dt=F.min("failed_dt"), failed_until=F.max("failed_until")
        ),
    )
