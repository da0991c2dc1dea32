"""Streaming jobs for the pollution feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, lit, to_date

from barolake.functions.columns import alias_columns
from barolake.functions.keys import extract_location
from barolake.functions.measures import MODERATE_AIR_INDEX, in_range_sql
from barolake.functions.times import utc_day, utc_time
from barolake.operators.joins import (
    join_aggregate,
    aggregate_with_single_shuffle,
    skewed_left_join,
)
from barolake.operators.tables import union_by_name
from barolake.session import cached
from barolake.streaming.job import StreamJob, is_new_batch


class PollutionDeliveries(StreamJob):
    """Deduplicates pollution records, regardless of how late a duplicate arrives.

    Revisions have a different path or ingestion time, so they are kept as separate records.
    Duplicates share a day, so each batch is checked only against keys in its own day partitions.
    """

    inputs = {
        "pollution_records": [
            "path",
            "dt",
            "main",
            "components",
            "ingestion_id",
            "ingested_at",
        ]
    }

    _DELIVERY = ["dt", "path", "ingested_at"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.deliveries = self.stored("deliveries", "day")

    def prepare(self, pollution: DataFrame) -> DataFrame:
        measure_cols = ("main.aqi", "components.pm2_5", "components.no2")
        return pollution.select(
            "path",
            "dt",
            "ingested_at",
            "ingestion_id",
            *measure_cols,
            utc_day("dt").alias("day"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_new_batch(self.deliveries, batch_id):
            return
        dedup_keys = ["day", *self._DELIVERY]
        flagged = batch.withColumn("seen", lit(False))
        if self.deliveries.exists:
            existing = self.deliveries.read(self.deliveries.partitions_of(batch))
            existing = existing.dropna(subset=self._DELIVERY).selectExpr(
                *dedup_keys, "true AS seen"
            )
            flagged = union_by_name([flagged, existing])

        def deduplicate(df: DataFrame) -> DataFrame:
            first_values = (
                first(name).alias(name) for name in batch.drop(*dedup_keys).columns
            )
            deduplicated = df.groupBy(*dedup_keys).agg(
                F.max("seen").alias("seen"), *first_values
            )
            return deduplicated.filter("NOT seen").select(*batch.columns)

        new_records = aggregate_with_single_shuffle(
            flagged, dedup_keys, deduplicate, by_range=True
        )
        self.deliveries.append(new_records, batch_id, gathered=True)

    def result(self) -> DataFrame:
        return self.deliveries.read().drop("day")


class FeedPairs(StreamJob):
    """Left-joins weather to pollution on location and timestamp, regardless of arrival order.

    Each batch is joined only with candidate rows from the same days, and matches are appended.
    Unmatched weather rows are written immediately to separate partitions and removed from them once
    a match arrives, so the table holds the complete left join after every batch.
    """

    inputs = {
        "weather_records": ["path", "dt", "main", "rain"],
        "pollution_records": ["path", "dt", "main", "components"],
    }

    _KEY = ["dt", "location", "day"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.arrivals = self.stored("arrivals", "day")
        self.pairs = self.stored("pairs", "day", "matched")

    def prepare(self, weather: DataFrame, pollution: DataFrame) -> DataFrame:
        join_keys = alias_columns(
            location=extract_location("path"), dt="dt", day=utc_day("dt")
        )
        weather = weather.select(
            *join_keys,
            "main.temp",
            *alias_columns(rain="rain.1h", is_weather=lit(True)),
        )
        pollution = pollution.select(
            *join_keys, "main.aqi", "components.pm2_5", lit(False).alias("is_weather")
        )
        return weather.unionByName(pollution, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(self.arrivals, batch_id):
            self.arrivals.append(batch.withColumn("batch_id", lit(batch_id)), batch_id)
        if not is_new_batch(self.pairs, batch_id):
            return

        days = self.arrivals.partitions_of(batch)
        records = self.arrivals.read(days)
        is_new = col("batch_id") == batch_id
        new_weather, new_pollution = self._sides(records.filter(is_new))
        existing_weather, _ = self._sides(records.filter(~is_new))
        _, all_pollution = self._sides(records)

        outputs = [
            skewed_left_join(new_weather, all_pollution, self._KEY),
            existing_weather.join(new_pollution, self._KEY).withColumn(
                "matched", lit(True)
            ),
        ]
        unmatched_partitions = [(day, "false") for (day,) in days]
        if self.pairs.exists:
            new_keys = new_pollution.select(*self._KEY).distinct()
            outputs.append(
                join_aggregate(
                    self.pairs.read(unmatched_partitions),
                    new_keys,
                    self._KEY,
                    "left_anti",
                )
            )
        self.pairs.replace(union_by_name(outputs), unmatched_partitions, batch_id)

    def _sides(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (
            df.filter("is_weather").select(*self._KEY, "temp", "rain"),
            df.filter("NOT is_weather").select(*self._KEY, "aqi", "pm2_5"),
        )

    def result(self) -> DataFrame:
        return self.pairs.read().select(
            "location", "dt", "temp", "rain", "matched", "aqi", "pm2_5"
        )


class PollutionAlerts(StreamJob):
    """Raises alerts for sliding windows in which a location's mean AQI is moderate or worse.

    Aggregates are stored for every window because a late record can trigger or clear an alert.
    """

    inputs = {"pollution_records": ["path", "dt", "main", "components"]}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, folder)
        self.length = length
        self.slide = slide
        self.periods = self.stored("periods", "day")
        self.alerts = self.stored("alerts", "day")

    def prepare(self, pollution: DataFrame) -> DataFrame:
        readings = pollution.filter(in_range_sql("main.aqi")).select(
            *alias_columns(
                location=extract_location("path"),
                recorded_at=utc_time("dt"),
                records=lit(1),
                index_sum="main.aqi",
                max_index="main.aqi",
                max_pm2_5="components.pm2_5",
            )
        )
        window = F.window("recorded_at", self.length, self.slide)
        return (
            readings.withColumn("window_start", window["start"])
            .withColumn("day", to_date("window_start"))
            .drop("recorded_at")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._add_up(batch)) as batch_aggregates:
            if is_new_batch(self.periods, batch_id):
                self.periods.merge(batch_aggregates, self._add_up, batch_id)
            if is_new_batch(self.alerts, batch_id):
                days = self.alerts.partitions_of(batch_aggregates)
                alert_condition = f"index_sum >= {MODERATE_AIR_INDEX} * records"
                self.alerts.replace(
                    self.periods.read(days).filter(alert_condition), days, batch_id
                )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("location", "window_start", "day").agg(
            *(F.sum(name).alias(name) for name in ("records", "index_sum")),
            *(F.max(name).alias(name) for name in ("max_index", "max_pm2_5")),
        )

    def result(self) -> DataFrame:
        alerts = self.alerts.read().withColumn(
            "mean_index", expr("index_sum / records")
        )
        return alerts.select(
            "location",
            "window_start",
            "records",
            "mean_index",
            "max_index",
            "max_pm2_5",
        )
