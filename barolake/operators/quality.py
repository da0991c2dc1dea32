"""Data quality checks: range violations, duplicates, coverage, late arrivals and failed casts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    countDistinct,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from barolake.functions.casts import TEXT_CONVERTERS
from barolake.functions.columns import alias_columns
from barolake.functions.measures import (
    PLAUSIBLE_RANGES,
    celsius,
    in_range_sql,
    null_if_out_of_range,
)
from barolake.functions.times import (
    epoch_hour,
    count_distinct_hours,
    parse_iso_time,
    utc_day,
)
from barolake.operators.daily_report import DAY_KEY
from barolake.operators.joins import join_aggregate
from barolake.operators.records import (
    OBSERVATION_KEY,
    REVISION_ORDER,
    union_feeds,
    get_latest_records,
    with_location,
)
from barolake.operators.silver import MEASURES
from barolake.schemas import AIR_POLLUTION, WEATHER


def is_out_of_range(feed: str) -> Column:
    """Return whether a record of ``feed`` has a physically impossible reading, ignoring nulls."""
    return expr(f"({' AND '.join(map(in_range_sql, PLAUSIBLE_RANGES[feed]))}) IS FALSE")


def find_range_violations(records: DataFrame, feed: str) -> DataFrame:
    """Return one row per record and field whose reading is outside its plausible range."""
    checks = ", ".join(
        f"'{field}', double({field}), {in_range_sql(field)}"
        for field in PLAUSIBLE_RANGES[feed]
    )
    readings = (
        f"stack({len(PLAUSIBLE_RANGES[feed])}, {checks}) AS (field, value, in_range)"
    )
    validated = records.select(lit(feed).alias("feed"), "path", "dt", expr(readings))
    return validated.filter("NOT in_range").drop("in_range")


def try_cast_measures(flattened: DataFrame, feed: str) -> DataFrame:
    """Unpivot string measures into one row per record and measure, with ``text`` and cast ``value``."""
    types = {measure.column: measure.type for measure in MEASURES[feed].values()}
    conversions = [
        when(
            col("column_name").isin(
                [name for name in types if types[name] == target_type]
            ),
            convert("text").cast("double"),
        )
        for target_type, convert in TEXT_CONVERTERS.items()
    ]
    unpivoted = flattened.unpivot(["path", "dt"], list(types), "column_name", "text")
    return unpivoted.withColumns({"feed": lit(feed), "value": coalesce(*conversions)})


def summarize_casts(cast_results: DataFrame) -> DataFrame:
    """Aggregate :func:`try_cast_measures` by measure, with a separate row per distinct ``failure``."""
    failure = expr(
        "if(text IS NOT NULL AND value IS NULL, struct(path, dt, text), NULL)"
    )
    return cast_results.groupBy("feed", "column_name", failure.alias("failure")).agg(
        expr("count(*) - count(text) AS missing"),
        expr("count(value) AS converted"),
        expr("count(text) - count(value) AS failed"),
        expr("sum(value) AS total"),
    )


def find_duplicate_observations(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Find observations saved more than once. Revisions count as new versions; exact copies do not.

    Duplicates are rare, so a plain count filters the records before the expensive distinct counts.
    """
    key = ["dt", "location", "feed"]
    records = union_feeds(weather, pollution)
    duplicate_keys = records.groupBy(*key).count().filter("count > 1")
    return (
        join_aggregate(records, duplicate_keys, key, "left_semi")
        .groupBy(*records.columns)
        .agg(count("*").alias("copies"))
        .groupBy("feed", *OBSERVATION_KEY)
        .agg(
            F.sum("copies").alias("records"),
            countDistinct(*REVISION_ORDER).alias("versions"),
            countDistinct("path").alias("files"),
            countDistinct("ingestion_id").alias("runs"),
            max_by("ingestion_id", struct(*REVISION_ORDER)).alias(
                "latest_ingestion_id"
            ),
        )
    )


def compute_feed_coverage(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Compute feed completeness per location and day, and count timestamps an exact join would drop."""
    observations = (
        union_feeds(weather, pollution)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            expr(f"bool_or(feed = '{WEATHER}') AS in_weather"),
            expr(f"bool_or(feed = '{AIR_POLLUTION}') AS in_pollution"),
        )
    )
    return (
        observations.groupBy("location", utc_day("dt").alias("recorded_day"))
        .agg(
            count_distinct_hours(expr("if(in_weather, dt, NULL)")).alias(
                "weather_hours"
            ),
            count_distinct_hours(expr("if(in_pollution, dt, NULL)")).alias(
                "pollution_hours"
            ),
            expr("count_if(in_weather AND in_pollution) AS shared_times"),
            expr("count_if(NOT in_pollution) AS weather_only"),
            expr("count_if(NOT in_weather) AS pollution_only"),
        )
        .withColumn("complete", expr("weather_hours = 24 AND pollution_hours = 24"))
    )


def audit_runs(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Summarize each ingestion run. A record is late if ingested over one calendar day after ``dt``."""
    file_stats = (
        union_feeds(weather, pollution)
        .withColumns({"day": utc_day("dt"), "arrival": parse_iso_time("ingested_at")})
        .groupBy("feed", "ingestion_id", "path")
        .agg(
            count("*").alias("records"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.min("arrival").alias("started_at"),
            F.max("arrival").alias("ended_at"),
            expr("count_if(datediff(date(arrival), day) > 1) AS late_records"),
        )
    )
    return (
        with_location(file_stats)
        .groupBy("feed", "ingestion_id")
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("files"),
            countDistinct("location").alias("locations"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("late_records").alias("late_records"),
        )
    )


def build_cleaned_daily_report(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Build a daily report from the latest records, ignoring out-of-range readings.

    A day is included if either feed has data. Rain readings cover the preceding hour, so each clock
    hour contributes its maximum value, regardless of how often a location reports.
    """
    readings = alias_columns(
        temperature=celsius(null_if_out_of_range("main.temp")),
        humidity=null_if_out_of_range("main.humidity"),
        rain=null_if_out_of_range("rain.1h"),
    )
    daily_weather = (
        get_latest_records(weather, *readings)
        .groupBy("location", utc_day("dt").alias("recorded_day"), epoch_hour("dt"))
        .agg(
            *(F.sum(name).alias(name) for name in ("temperature", "humidity")),
            *(
                count(name).alias(f"{name}_values")
                for name in ("temperature", "humidity")
            ),
            F.max("rain").alias("rain"),
        )
        .groupBy(*DAY_KEY)
        .agg(
            expr(
                "try_divide(sum(temperature), sum(temperature_values)) AS avg_temperature"
            ),
            expr("try_divide(sum(humidity), sum(humidity_values)) AS humidity"),
            F.sum("rain").alias("rain"),
        )
    )
    air_fields = {
        "pm2_5": "components.pm2_5",
        "no2": "components.no2",
        "air_quality_index": "main.aqi",
    }
    daily_pollution = (
        get_latest_records(
            pollution,
            *(
                null_if_out_of_range(field).alias(name)
                for name, field in air_fields.items()
            ),
        )
        .groupBy("location", utc_day("dt").alias("recorded_day"))
        .agg(*(avg(name).alias(name) for name in air_fields))
    )
    return daily_weather.join(daily_pollution, DAY_KEY, "full")
