"""Weather analyses: rollups, wet and dry spells, correlations, wind roses and anomalies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    count_if,
    date_sub,
    expr,
    stddev_samp,
    trunc,
    when,
)

from barolake.functions.measures import is_wet, null_if_out_of_range, wind_sector
from barolake.functions.times import hour_of_day
from barolake.operators.joins import join_aggregate
from barolake.operators.locations import with_country
from barolake.operators.records import get_latest_records
from barolake.schemas import POLLUTANTS

CORRELATED_MEASURES = ("avg_temperature", "humidity", "pressure", "wind_speed", "rain")
MIN_CORRELATION_DAYS = 3


def country_rollup(report: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up the daily report by country and month, with country subtotals and a grand total."""
    level = "CASE grouping_id() WHEN 0 THEN 'country_month' WHEN 1 THEN 'country' ELSE 'all' END"
    rolled_up = (
        with_country(report, locations)
        .withColumn("month", trunc("recorded_day", "month"))
        .rollup("country_code", "month")
        .agg(
            expr(level).alias("level"),
            countDistinct("location").alias("locations"),
            count("*").alias("location_days"),
            count_if(is_wet("rain")).alias("wet_days"),
            avg("avg_temperature").alias("avg_temperature"),
            avg("air_quality_index").alias("air_quality_index"),
            F.max("max_temperature").alias("max_temperature"),
            F.min("min_temperature").alias("min_temperature"),
        )
    )
    return rolled_up.selectExpr("level", "* EXCEPT (level)")


def wet_and_dry_spells(report: DataFrame) -> DataFrame:
    """Find spells of consecutive wet or dry days per location. A missing day ends a spell.

    Uses the gaps-and-islands technique: the date minus its row number per location and kind is
    constant within a spell, so it serves as the grouping key.
    """
    row_number = F.row_number().over(
        Window.partitionBy("location", "kind").orderBy("recorded_day")
    )
    return (
        report.withColumn("kind", when(is_wet("rain"), "wet").otherwise("dry"))
        .withColumn("spell", date_sub("recorded_day", row_number))
        .groupBy("location", "kind", "spell")
        .agg(
            F.min("recorded_day").alias("first_day"),
            F.max("recorded_day").alias("last_day"),
            count("*").cast("int").alias("days"),
            F.sum("rain").alias("rain"),
            F.max("max_rain").alias("max_rain"),
        )
        .select("location", "first_day", "last_day", "kind", "days", "rain", "max_rain")
    )


def pollutant_correlations(
    report: DataFrame, measures: Sequence[str] = CORRELATED_MEASURES
) -> DataFrame:
    """Compute the Pearson correlation of each daily weather measure and pollutant per location.

    Null rain is treated as zero, and invalid (negative) pollutant readings are skipped. The
    coefficient is null if there are too few days or either variable is constant.
    """
    is_valid_pair = "x IS NOT NULL AND y >= 0"
    is_defined = (
        f"count(x) >= {MIN_CORRELATION_DAYS} AND min(x) < max(x) AND min(y) < max(y)"
    )
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return (
        report.fillna(0, "rain")
        .unpivot(["location", *POLLUTANTS], list(measures), "measure", "x")
        .unpivot(["location", "measure", "x"], list(POLLUTANTS), "pollutant", "y")
        .withColumns(
            {name: expr(f"if({is_valid_pair}, {name}, NULL)") for name in ("x", "y")}
        )
        .groupBy("location", "measure", "pollutant")
        .agg(
            count("x").alias("days"),
            expr(f"if({is_defined}, {pearson}, NULL) AS correlation"),
        )
    )


def wind_rose(weather: DataFrame) -> DataFrame:
    """Compute each location's wind direction distribution, which a mean direction cannot show."""
    wind_columns = (
        null_if_out_of_range(f"wind.{name}").alias(name) for name in ("speed", "deg")
    )
    share = col("records") / F.sum("records").over(Window.partitionBy("location"))
    return (
        get_latest_records(weather, *wind_columns, "wind.gust")
        .filter("speed IS NOT NULL AND deg IS NOT NULL")
        .groupBy("location", wind_sector("deg", "speed").alias("sector"))
        .agg(
            count("*").alias("records"),
            avg("speed").alias("mean_speed"),
            F.max("gust").alias("max_gust"),
        )
        .select(
            "location",
            "sector",
            "records",
            share.alias("share"),
            "mean_speed",
            "max_gust",
        )
    )


def temperature_anomalies(weather: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Find temperatures with an absolute z-score above ``threshold`` for the location and hour."""
    group_keys = ["location", "hour_of_day"]
    readings = (
        get_latest_records(weather, "main.temp")
        .filter("temp IS NOT NULL")
        .withColumn("hour_of_day", hour_of_day("dt"))
    )
    baseline = (
        readings.groupBy(*group_keys)
        .agg(
            avg("temp").alias("usual_temp"),
            stddev_samp("temp").alias("spread"),
            expr("min(temp) < max(temp) AS varies"),
        )
        .filter("varies")
    )
    return (
        join_aggregate(readings, baseline, group_keys, "inner")
        .withColumn("z_score", expr("try_divide(temp - usual_temp, spread)"))
        .filter(F.abs("z_score") > threshold)
        .select("location", "dt", "temp", "usual_temp", "spread", "z_score")
    )
