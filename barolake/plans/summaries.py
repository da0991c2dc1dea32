"""Job that maintains the daily distinct-count sketches."""

from pyspark.sql import DataFrame, SparkSession

from barolake.operators.sketches import build_daily_sketches, estimate_distinct_counts
from barolake.sources.versioned import VersionedTable


class SketchStore:
    """Store sketches per feed and day that can be merged to estimate counts over longer periods."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def refresh(self, weather: DataFrame, pollution: DataFrame) -> None:
        """Upsert sketches by feed and day. The input must contain all records for its days."""
        sketches = build_daily_sketches(weather, pollution)
        if self.table.exists:
            unchanged = self.table.read().join(sketches, ["feed", "day"], "left_anti")
            sketches = sketches.unionByName(unchanged)
        self.table.replace(sketches, partitions=None)

    def estimates(self) -> DataFrame:
        """Estimate daily, monthly and overall distinct counts using only the stored sketches."""
        return estimate_distinct_counts(self.table.read())
