"""Shared transformations for the saved, nested records of the weather and air pollution feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from barolake.functions.keys import extract_location
from barolake.schemas import AIR_POLLUTION, WEATHER

OBSERVATION_KEY = ["location", "dt"]

# An observation's latest revision is the record that sorts last by these columns.
REVISION_ORDER = ["ingested_at", "path"]


def with_location(records: DataFrame) -> DataFrame:
    """Add a ``location`` column extracted from each record's path."""
    return records.withColumn("location", extract_location("path"))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the full row that sorts last by ``order_by``.

    This uses an aggregate rather than a ranking window, so partial aggregation reduces the
    duplicates of a hot key before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    max_row = F.max(struct(*order_by, *value_columns)).alias("winner")
    return df.groupBy(*keys).agg(max_row).select(*keys, "winner.*")


def get_latest_records(records: DataFrame, *fields: Column | str) -> DataFrame:
    """Return ``fields`` from the latest record for each location and ``dt``."""
    projected = with_location(records).select(
        *OBSERVATION_KEY, *REVISION_ORDER, *fields
    )
    return max_row_per_key(projected, OBSERVATION_KEY, REVISION_ORDER).drop(
        *REVISION_ORDER
    )


def union_feeds(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Union both feeds on their shared columns, adding ``feed`` and ``location``."""
    shared_columns = ("path", "dt", "ingestion_id", "ingested_at")
    return with_location(
        weather.select(lit(WEATHER).alias("feed"), *shared_columns).unionByName(
            pollution.select(lit(AIR_POLLUTION).alias("feed"), *shared_columns)
        )
    )
