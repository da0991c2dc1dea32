"""Air quality analyses of the pollution feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode_outer,
    expr,
    row_number,
    trunc,
)

from barolake.functions.measures import POOR_AIR_INDEX, null_if_out_of_range
from barolake.functions.times import count_distinct_hours, hour_of_day, utc_day
from barolake.operators.locations import with_country
from barolake.operators.records import (
    OBSERVATION_KEY,
    get_latest_records,
    with_location,
)
from barolake.schemas import POLLUTANTS

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def _valid_pollutant_columns(pollutants: Sequence[str]) -> list[Column]:
    return [
        null_if_out_of_range(f"components.{name}").alias(name) for name in pollutants
    ]


def aggregate_by_condition(
    weather: DataFrame,
    pollution: DataFrame,
    pollutants: Sequence[str] = ("pm2_5", "pm10", "no2", "o3"),
) -> DataFrame:
    """Aggregate air quality by weather condition, counting each observation once per condition."""
    condition_names = expr(
        "array_distinct(transform(array_compact(conditions), c -> lower(trim(c))))"
    )
    air_quality = get_latest_records(
        pollution,
        null_if_out_of_range("main.aqi").alias("aqi"),
        *_valid_pollutant_columns(pollutants),
    )
    return (
        get_latest_records(weather, col("weather.main").alias("conditions"))
        .join(air_quality, OBSERVATION_KEY)
        .withColumn("condition_name", explode_outer(condition_names))
        .fillna("none", "condition_name")
        .groupBy("condition_name")
        .agg(
            count("*").alias("observations"),
            expr(f"count_if(aqi >= {POOR_AIR_INDEX}) AS poor_observations"),
            *(avg(name).alias(name) for name in pollutants),
        )
    )


def hourly_profile(
    pollution: DataFrame, pollutants: Sequence[str] = ("no2", "o3", "pm2_5")
) -> DataFrame:
    """Compute each pollutant's mean, exact median and maximum by location and UTC hour of day.

    The median is derived from a cumulative count over distinct values. This pre-aggregates skewed
    locations before the window moves each group to a single task, and it can spill to disk, unlike
    the in-memory buffer used by ``median``.
    """
    group_keys = ["location", "pollutant", "hour_of_day"]
    group_window = Window.partitionBy(*group_keys)
    cumulative_window = group_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lower_median = "min(if(2 * up_to >= total, value, NULL))"
    upper_median = "min(if(2 * up_to > total, value, NULL))"
    return (
        get_latest_records(pollution, *_valid_pollutant_columns(pollutants))
        .withColumn("hour_of_day", hour_of_day("dt"))
        .unpivot(["location", "hour_of_day"], list(pollutants), "pollutant", "value")
        .filter("value IS NOT NULL")
        .groupBy(*group_keys, "value")
        .agg(count("*").alias("times"))
        .withColumns(
            {
                "up_to": F.sum("times").over(cumulative_window),
                "total": F.sum("times").over(group_window),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("times").alias("readings"),
            expr("sum(value * times) / sum(times) AS mean_value"),
            expr(f"({lower_median} + {upper_median}) / 2 AS median_value"),
            F.max("value").alias("max_value"),
        )
    )


def rank_most_polluted(
    pollution: DataFrame, locations: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` locations by hours of poor air quality for each country and month."""
    monthly_stats = (
        get_latest_records(pollution, null_if_out_of_range("main.aqi").alias("aqi"))
        .filter("aqi IS NOT NULL")
        .groupBy("location", utc_day("dt").alias("day"))
        .agg(
            count_distinct_hours("dt").alias("hours"),
            count_distinct_hours(expr(f"if(aqi >= {POOR_AIR_INDEX}, dt, NULL)")).alias(
                "poor_hours"
            ),
            F.sum("aqi").alias("index_sum"),
            count("*").alias("records"),
        )
        .groupBy("location", trunc("day", "month").alias("month"))
        .agg(
            F.sum("hours").alias("hours"),
            F.sum("poor_hours").alias("poor_hours"),
            expr("sum(index_sum) / sum(records) AS mean_index"),
        )
    )
    rank_window = Window.partitionBy("country_code", "month").orderBy(
        desc("poor_hours"), "location"
    )
    return (
        with_country(monthly_stats, locations)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "country_code",
            "month",
            "place",
            "location",
            "hours",
            "poor_hours",
            "mean_index",
        )
    )


def approximate_percentiles(
    pollution: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each pollutant's p50, p95 and p99 per location using mergeable sketches."""
    quantiles = ", ".join(f"{quantile}D" for quantile in PERCENTILES.values())
    accuracy = round(1 / rank_error)
    agg_exprs = [
        f"""struct(count({name}) AS readings,
                   percentile_approx({name}, array({quantiles}), {accuracy}) AS estimates) AS {name}"""
        for name in POLLUTANTS
    ]
    return (
        with_location(pollution)
        .select("location", *_valid_pollutant_columns(POLLUTANTS))
        .groupBy("location")
        .agg(*map(expr, agg_exprs))
        .unpivot("location", list(POLLUTANTS), "pollutant", "summary")
        .filter("summary.readings > 0")
        .selectExpr(
            "location",
            "pollutant",
            "summary.readings",
            *(
                f"summary.estimates[{index}] AS {name}"
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )
