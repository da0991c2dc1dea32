"""Tables that are updated incrementally with each load instead of being rebuilt.

Both are partitioned by day. A load rewrites only the affected partitions and commits atomically,
so an interrupted merge leaves the previous version readable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, unix_date, when

from barolake.functions.times import DAY, utc_day
from barolake.operators.daily_report import DAY_KEY, daily_report_from_records
from barolake.operators.joins import join_aggregate, aggregate_with_single_shuffle
from barolake.operators.records import (
    OBSERVATION_KEY,
    REVISION_ORDER,
    union_feeds,
    max_row_per_key,
    with_location,
)
from barolake.session import cached
from barolake.sources.versioned import VersionedTable


def _with_location_and_day(records: DataFrame) -> DataFrame:
    return with_location(records).withColumn("recorded_day", utc_day("dt"))


class CurrentObservations:
    """A table of one feed's latest record per location and ``dt``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, ["recorded_day"])

    def upsert(self, records: DataFrame) -> None:
        """Insert new observations and replace the entire row for revised ones.

        Precedence depends only on the records, so loads are idempotent and order-independent.
        """
        self.table.merge(
            _with_location_and_day(records), _deduplicate_by_day, gathered=True
        )


def _deduplicate_by_day(records: DataFrame) -> DataFrame:
    def keep_latest(rows: DataFrame) -> DataFrame:
        return max_row_per_key(rows, [*OBSERVATION_KEY, "recorded_day"], REVISION_ORDER)

    return aggregate_with_single_shuffle(
        records, ["recorded_day", *OBSERVATION_KEY], keep_latest, by_range=True
    )


class StoredReport:
    """The daily report table. Each row tracks the ``first_load`` and ``last_load`` that wrote it."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, ["recorded_day"])

    def rebuild(self, weather: DataFrame, pollution: DataFrame, load: int = 0) -> None:
        """Rebuild the entire report from the given records."""
        self.table.replace(
            _with_load_columns(daily_report_from_records(weather, pollution), load),
            partitions=None,
        )

    def merge(
        self,
        feeds: tuple[DataFrame, DataFrame],
        updates: tuple[DataFrame, DataFrame],
        load: int,
    ) -> None:
        """Recompute the location-days affected by ``updates``, no matter how late they arrive.

        ``feeds`` holds all weather and pollution records, and ``updates`` the subset that is new.
        Load numbers must increase; merging the same load again is a no-op.
        """
        with cached(
            _with_location_and_day(union_feeds(*updates)).select(*DAY_KEY).distinct()
        ) as affected_keys:
            epoch_day = unix_date("recorded_day")
            first_day, last_day = affected_keys.agg(
                F.min(epoch_day), F.max(epoch_day)
            ).first()
            if first_day is None:
                return
            # A simple range predicate is pushed down to the scans, so older history is not read.
            in_range = col("dt").between(first_day * DAY, (last_day + 1) * DAY - 1)
            weather, pollution = (
                join_aggregate(
                    _with_location_and_day(feed.filter(in_range)),
                    affected_keys,
                    DAY_KEY,
                    "left_semi",
                )
                for feed in feeds
            )
            with cached(
                _with_load_columns(daily_report_from_records(weather, pollution), load)
            ) as recomputed:
                self.table.merge(recomputed, _merge_report_versions)

    def changes_of(self, load: int) -> DataFrame:
        """Return the report with each row's ``action`` in ``load``: inserted, updated or untouched."""
        action = (
            when(col("first_load") == load, "inserted")
            .when(col("last_load") == load, "updated")
            .otherwise("untouched")
        )
        return self.table.read().withColumn("action", action)


def _with_load_columns(report: DataFrame, load: int) -> DataFrame:
    return report.withColumns({"first_load": lit(load), "last_load": lit(load)})


def _merge_report_versions(rows: DataFrame) -> DataFrame:
    measures = rows.drop(*DAY_KEY, "first_load", "last_load").columns
    return (
        rows.groupBy(*DAY_KEY)
        .agg(
            max_by(struct(*measures), "last_load").alias("measures"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
        .select(*DAY_KEY, "measures.*", "first_load", "last_load")
    )
