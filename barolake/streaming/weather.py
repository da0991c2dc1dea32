"""Streaming jobs over the weather feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    crc32,
    date_add,
    expr,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from barolake.functions.columns import alias_columns
from barolake.functions.keys import extract_location
from barolake.functions.measures import celsius
from barolake.functions.times import HOUR, utc_day, utc_time
from barolake.operators.daily_report import DAY_KEY
from barolake.operators.joins import join_aggregate
from barolake.operators.rain_labels import LABEL, label_days
from barolake.operators.records import REVISION_ORDER, max_row_per_key, with_location
from barolake.session import cached, setting
from barolake.sources.versioned import VersionedTable
from barolake.streaming.job import StreamJob, is_new_batch


def _read_stored_since(
    table: VersionedTable, start_day: date | None, changes: DataFrame
) -> DataFrame | None:
    """Read partitions on or after ``start_day``, filtered to the locations in ``changes``."""
    partitions = {
        partition
        for partition in table.partitions()
        if start_day and partition >= (str(start_day),)
    }
    if not partitions:
        return None
    locations = changes.select("location").distinct()
    return table.read(partitions).join(locations, "location", "left_semi")


def _union_with_stored(changes: DataFrame, stored: DataFrame | None) -> DataFrame:
    return changes if stored is None else stored.select(*changes.columns).union(changes)


def _replace_changed_rows(
    table: VersionedTable,
    key_columns: list[str],
    old_df: DataFrame | None,
    new_df: DataFrame,
    batch_id: int,
) -> None:
    """Replace the rows of ``old_df`` with ``new_df``, rewriting only the partitions that differ."""
    if old_df is None:
        table.append(new_df, batch_id)
        return
    signed_rows = old_df.withColumn("sign", lit(-1)).unionByName(
        new_df.withColumn("sign", lit(1))
    )
    net_counts = signed_rows.groupBy(*new_df.columns).agg(F.sum("sign").alias("sign"))
    with cached(net_counts.filter("sign != 0")) as diff_df:
        changed_partitions = table.partitions_of(diff_df)
        unchanged = join_aggregate(
            table.read(changed_partitions),
            diff_df.select(*key_columns),
            key_columns,
            "left_anti",
        )
        upserts = diff_df.filter("sign > 0").drop("sign")
        table.replace(unchanged.unionByName(upserts), changed_partitions, batch_id)


class DailyWeather(StreamJob):
    """Aggregate daily weather per location, storing sums and counts so late records merge incrementally."""

    inputs = {"weather_records": ["path", "dt", "main", "rain"]}

    _TOTALS = {
        "records": "sum",
        "temperature_sum": "sum",
        "temperature_values": "sum",
        "max_temperature": "max",
        "min_temperature": "min",
        "humidity_sum": "sum",
        "humidity_values": "sum",
        "rain": "sum",
        "max_rain": "max",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = self.stored("days", "recorded_day")

    def prepare(self, weather: DataFrame) -> DataFrame:
        rain = col("rain.1h").cast("float")
        return weather.select(
            *alias_columns(
                location=extract_location("path"),
                recorded_day=utc_day("dt"),
                records=lit(1),
                temperature_sum=celsius("main.temp"),
                temperature_values=expr("int(main.temp IS NOT NULL)"),
                max_temperature=celsius("main.temp_max"),
                min_temperature=celsius("main.temp_min"),
                humidity_sum="main.humidity",
                humidity_values=expr("int(main.humidity IS NOT NULL)"),
                rain=rain,
                max_rain=rain,
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(self.days, batch_id):
            with cached(self._add_up(batch)) as changes:
                self.days.merge(changes, self._add_up, batch_id)

    def _add_up(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in self._TOTALS.items()
        )
        return df.groupBy(*DAY_KEY).agg(*agg_exprs)

    def result(self) -> DataFrame:
        return self.days.read().selectExpr(
            *DAY_KEY,
            "records",
            "try_divide(temperature_sum, temperature_values) AS avg_temperature",
            "max_temperature",
            "min_temperature",
            "try_divide(humidity_sum, humidity_values) AS humidity",
            "rain",
            "max_rain",
        )


class CurrentWeather(StreamJob):
    """Track each location's latest observation and the day from which its feed would resume.

    State is one row per location regardless of history size, so it lives in Spark's state store,
    which emits only updated locations. The state partition count is fixed on first start and
    defaults to one per core, since each partition writes a file in every batch. The output table
    is bucketed by location, and each batch rewrites only the buckets that have updates.
    """

    inputs = {
        "weather_records": ["path", "dt", "main", "wind", "ingestion_id", "ingested_at"]
    }

    _BUCKETS = 16

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        super().__init__(spark, folder)
        self.state_partitions = (
            state_partitions or spark.sparkContext.defaultParallelism
        )
        self.locations = self.stored("locations", "_bucket")

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        with setting(self.spark, "spark.sql.shuffle.partitions", self.state_partitions):
            return super().start(*streams, every=every)

    def prepare(self, weather: DataFrame) -> DataFrame:
        value_columns = ("main.temp", "main.humidity", "wind.speed", "ingestion_id")
        latest_record = F.max(struct("dt", *REVISION_ORDER, *value_columns))
        return (
            with_location(weather)
            .groupBy("location")
            .agg(latest_record.alias("newest"), count("*").alias("records"))
            .select(
                "location",
                utc_time("newest.dt").alias("recorded_at"),
                "newest.temp",
                "newest.humidity",
                col("newest.speed").alias("wind_speed"),
                "newest.ingestion_id",
                date_add(utc_day("newest.dt"), 1).alias("resume_day"),
                "records",
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # A location's record count only increases, so the highest count marks the latest row, even on replay.
        with cached(
            batch.withColumn("_bucket", crc32("location") % self._BUCKETS)
        ) as updates:
            self.locations.merge(
                updates,
                lambda df: max_row_per_key(df, ["location"], ["records"]),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.locations.read().selectExpr(
            "* EXCEPT (records, _bucket)", "records"
        )


class RainEpisodes(StreamJob):
    """Sessionize each location's rain records into episodes with gaps of at most ``max_pause`` seconds.

    Episodes are partitioned by end date. A batch cannot affect an episode that ended more than
    ``max_pause`` before its earliest record, so earlier partitions are pruned. Only the batch's
    locations are recomputed, and only partitions with changed episodes are rewritten.
    """

    inputs = {"weather_records": ["path", "dt", "rain"]}

    def __init__(self, spark: SparkSession, folder: str, max_pause: int = 2 * HOUR):
        super().__init__(spark, folder)
        self.max_pause = max_pause
        self.episodes = self.stored("episodes", "last_day")

    def prepare(self, weather: DataFrame) -> DataFrame:
        return with_location(weather.filter("rain.`1h` > 0")).selectExpr(
            "location",
            "dt AS first_dt",
            "dt AS last_dt",
            "1 AS records",
            "rain.`1h` AS peak_rain",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_new_batch(self.episodes, batch_id):
            return
        # Records in the same max_pause-wide time bucket always share an episode, so pre-aggregate them.
        bucketed = batch.withColumn(
            "episode", expr(f"floor(first_dt / {self.max_pause})")
        )
        with cached(self._combine(bucketed)) as intervals:
            start_day = intervals.agg(
                F.min(utc_day(col("first_dt") - self.max_pause))
            ).first()[0]
            stored = _read_stored_since(self.episodes, start_day, intervals)
            episodes = self._join_up(_union_with_stored(intervals, stored))
            episodes = episodes.withColumn("last_day", utc_day("last_dt"))
            _replace_changed_rows(
                self.episodes, ["location", "first_dt"], stored, episodes, batch_id
            )

    def _join_up(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("location").orderBy("first_dt")
        max_prior_end = F.max("last_dt").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessionized = intervals.withColumn(
            "starts_anew", col("first_dt") - max_prior_end > self.max_pause
        ).withColumn("episode", count_if("starts_anew").over(window))
        return self._combine(sessionized)

    @staticmethod
    def _combine(intervals: DataFrame) -> DataFrame:
        return (
            intervals.groupBy("location", "episode")
            .agg(
                F.min("first_dt").alias("first_dt"),
                F.max("last_dt").alias("last_dt"),
                F.sum("records").alias("records"),
                F.max("peak_rain").alias("peak_rain"),
            )
            .drop("episode")
        )

    def result(self) -> DataFrame:
        time_columns = alias_columns(
            started_at=utc_time("first_dt"), ended_at=utc_time("last_dt")
        )
        return self.episodes.read().select(
            "location", *time_columns, "records", "peak_rain"
        )


class RainLabels(StreamJob):
    """Label each location's daily rainfall with the rain class of its next day that has records.

    Rows are partitioned by the day their label comes from, with each location's latest row under
    ``date.max``. Partitions from a batch's earliest day onward therefore hold exactly the rows it
    can change: the days since then, plus each location's preceding day, however old that is.
    Only the batch's locations are relabelled, and only changed partitions are rewritten.
    """

    inputs = {"weather_records": ["path", "dt", "rain"]}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = self.stored("days", "labelled_from")

    def prepare(self, weather: DataFrame) -> DataFrame:
        rain = col("rain.1h").cast("float")
        key_columns = alias_columns(
            location=extract_location("path"), recorded_day=utc_day("dt")
        )
        return weather.select(*key_columns, *alias_columns(rain=rain, max_rain=rain))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_new_batch(self.days, batch_id):
            return
        with cached(self._add_up(batch)) as changes:
            start_day = changes.agg(F.min("recorded_day")).first()[0]
            stored = _read_stored_since(self.days, start_day, changes)
            labelled = label_days(self._add_up(_union_with_stored(changes, stored)))
            partition_day = coalesce("label_day", lit(date.max))
            labelled = labelled.withColumn("labelled_from", partition_day)
            _replace_changed_rows(self.days, DAY_KEY, stored, labelled, batch_id)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy(*DAY_KEY).agg(
            *alias_columns(rain=F.sum("rain"), max_rain=F.max("max_rain"))
        )

    def result(self) -> DataFrame:
        return self.days.read().select(*DAY_KEY, "rain", "max_rain", "label_day", LABEL)
