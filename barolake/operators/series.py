"""Time series operations per location: gap detection, resampling, rolling means and as-of joins.

No window here runs over a location's raw records. They are first aggregated to one row per hour,
or bucketed by day, which bounds the window partition size even for heavily skewed locations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnull,
    last,
    lead,
    lit,
    struct,
)

from barolake.functions.columns import alias_columns
from barolake.functions.keys import batch_path
from barolake.functions.measures import null_if_out_of_range
from barolake.functions.times import (
    DAY,
    HOUR,
    epoch_hour,
    count_distinct_hours,
    hour_start,
    utc_day,
    utc_time,
    zoned_day,
)
from barolake.operators.records import union_feeds, get_latest_records, with_location

# Averaging periods, in hours, used by air quality standards.
ROLLING_HOURS = {"o3": 8, "pm2_5": 24}


def summarize_day_batches(records: DataFrame, feed: str, zone: str) -> DataFrame:
    """Summarize records by location and day in the time zone ``zone``.

    Also counts the records whose UTC day or file path differs from that of their batch.
    """
    return (
        with_location(records)
        .withColumn("raw_day", zoned_day("dt", zone))
        .withColumn("batch_path", batch_path(lit(feed), "raw_day", "location"))
        .groupBy("location", "raw_day", "batch_path")
        .agg(
            count("*").alias("records"),
            count_distinct_hours("dt").alias("hours"),
            count_if(utc_day("dt") != col("raw_day")).alias("other_utc_day"),
            expr("count_if(path != batch_path) AS moved"),
        )
        .select(
            "location",
            "raw_day",
            "records",
            "hours",
            "other_utc_day",
            "batch_path",
            "moved",
        )
    )


def find_observation_gaps(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Find gaps longer than an hour between consecutive records of each feed and location.

    Such a gap cannot fall within one clock hour, so only each hour's min and max ``dt`` are needed.
    """
    window = Window.partitionBy("feed", "location").orderBy("hour")
    return (
        union_feeds(weather, pollution)
        .groupBy("feed", "location", epoch_hour("dt").alias("hour"))
        .agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
        .withColumn("next_dt", lead("first_dt").over(window))
        .filter(f"next_dt - last_dt > {HOUR}")
        .select(
            "feed",
            "location",
            *alias_columns(
                last_seen=utc_time("last_dt"),
                next_seen=utc_time("next_dt"),
                gap_seconds=expr("next_dt - last_dt"),
                missing_hours=epoch_hour("next_dt") - expr("hour + 1"),
            ),
        )
    )


def interpolate_hourly_temperature(
    weather: DataFrame, max_missing_hours: int = 6
) -> DataFrame:
    """Compute the hourly mean temperature in kelvin, filling short gaps by linear interpolation."""
    window = Window.partitionBy("location").orderBy("hour")
    num_steps = f"if(next_hour - hour <= {max_missing_hours + 1}, next_hour - hour, 1)"
    slope = "(next_temp - temp) / (next_hour - hour)"
    return (
        get_latest_records(weather, null_if_out_of_range("main.temp").alias("temp"))
        .filter("temp IS NOT NULL")
        .groupBy("location", epoch_hour("dt").alias("hour"))
        .agg(avg("temp").alias("temp"), count("*").alias("records"))
        .withColumns(
            {f"next_{name}": lead(name).over(window) for name in ("hour", "temp")}
        )
        .withColumn("step", expr(f"explode(sequence(0, {num_steps} - 1))"))
        .select(
            "location",
            hour_start(expr("hour + step")).alias("hour_start"),
            expr(f"if(step = 0, temp, temp + step * {slope}) AS temp"),
            expr("if(step = 0, records, 0) AS records"),
            expr("step > 0 AS filled"),
        )
    )


def compute_rolling_pollution(
    pollution: DataFrame, periods: dict[str, int] = ROLLING_HOURS
) -> DataFrame:
    """Compute trailing averages of the hourly mean of each pollutant.

    Windows are range-based over clock hours, so gaps in the data never extend them.
    """
    window = Window.partitionBy("location").orderBy("hour")
    rolling_columns = []
    for name, hours in periods.items():
        rolling_window = window.rangeBetween(1 - hours, 0)
        rolling_columns += [
            avg(name).over(rolling_window).alias(f"{name}_{hours}h"),
            count(name).over(rolling_window).cast("int").alias(f"{name}_hours"),
        ]
    readings = (
        null_if_out_of_range(f"components.{name}").alias(name) for name in periods
    )
    return (
        get_latest_records(pollution, *readings)
        .groupBy("location", epoch_hour("dt").alias("hour"))
        .agg(*(avg(name).alias(name) for name in periods))
        .select("location", hour_start("hour").alias("hour_start"), *rolling_columns)
    )


def as_of_join(left: DataFrame, right: DataFrame, tolerance: int) -> DataFrame:
    """Match each left row to its location's latest right row at most ``tolerance`` seconds older.

    The match is added as the ``partner`` struct. Both sides must have one row per ``location`` and
    ``dt``. Rows are split into time buckets that are matched independently, and a right row near
    the end of its bucket is replicated into the next one.
    """
    bucket_size = max(DAY, tolerance)
    buckets_expr = f"explode(sequence(floor(dt / {bucket_size}), floor((dt + {tolerance}) / {bucket_size})))"
    candidates = right.select(
        "location",
        "dt",
        struct(*right.drop("location").columns).alias("offer"),
        expr(buckets_expr).alias("block"),
    )
    window = (
        Window.partitionBy("location", "block")
        .orderBy("dt", "is_left")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        left.withColumn("block", expr(f"floor(dt / {bucket_size})"))
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn("is_left", isnull("offer"))
        .withColumn("newest", last("offer", ignorenulls=True).over(window))
        .filter("is_left")
        .selectExpr(
            *left.columns, f"if(dt - newest.dt <= {tolerance}, newest, NULL) AS partner"
        )
    )


def join_recent_pollution(
    weather: DataFrame, pollution: DataFrame, tolerance: int = 3 * HOUR
) -> DataFrame:
    """Join each current weather record to the most recent pollution reading for its location."""
    joined = as_of_join(
        get_latest_records(weather, "main.temp"),
        get_latest_records(pollution, "main.aqi", "components.pm2_5"),
        tolerance,
    )
    return joined.selectExpr(
        "location",
        "dt",
        "temp",
        "partner.dt AS pollution_dt",
        "partner.aqi",
        "partner.pm2_5",
    )
