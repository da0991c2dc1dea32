"""Build the training table for next-day rain prediction, and audit its labels and features.

Window partitions hold one row per day for a location, so their size is bounded by the date range
regardless of how many records the location has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lead,
    stddev_samp,
)

from barolake.functions.measures import rain_class
from barolake.schemas import WEATHER_MEASURES

LABEL = "rain_prediction"


def lead_by_day(column_name: str) -> Column:
    """Return a column's value from the location's next row by day, or null for the last row."""
    return lead(column_name).over(
        Window.partitionBy("location").orderBy("recorded_day")
    )


def with_next_row_rain(days: DataFrame) -> DataFrame:
    """Add the day, total rain and peak rain of each location's next row."""
    return days.withColumns(
        {
            "label_day": lead_by_day("recorded_day"),
            "next_rain": lead_by_day("rain"),
            "next_max_rain": lead_by_day("max_rain"),
        }
    )


def label_days(days: DataFrame) -> DataFrame:
    """Add the next row's rain class and ``label_day``, dropping the underlying rain amounts.

    The next row may follow a date gap, and a location's last day is labelled ``dry`` although its
    outcome is unknown. Use :func:`has_next_day_label` to exclude these cases.
    """
    labelled = with_next_row_rain(days).withColumn(
        LABEL, rain_class("next_rain", "next_max_rain")
    )
    return labelled.drop("next_rain", "next_max_rain")


def has_next_day_label() -> Column:
    """Return whether a row of :func:`label_days` is labelled from the next calendar day."""
    return datediff("label_day", "recorded_day") == 1


def training_table(report: DataFrame) -> DataFrame:
    """Return the twelve same-day weather features and the label for each report row."""
    return label_days(report).select(
        "recorded_day", "location", *WEATHER_MEASURES, LABEL
    )


def audit_labels(report: DataFrame) -> DataFrame:
    """Report each location's class balance and how many labels come from the next calendar day."""
    location_days = count("*").over(Window.partitionBy("location"))
    return (
        label_days(report)
        .withColumn("location_days", location_days)
        .groupBy("location", col(LABEL).alias("label"))
        .agg(
            count("*").alias("days"),
            expr("count(*) / max(location_days) AS share"),
            count_if(has_next_day_label()).alias("next_day"),
            count_if(~has_next_day_label()).alias("across_gap"),
            count_if(isnull("label_day")).alias("no_outcome"),
        )
    )


def profile_features(training: DataFrame) -> DataFrame:
    """Compute summary statistics and null counts for each feature and rain class."""
    features = training.selectExpr(
        f"{LABEL} AS label", *(f"double({name}) AS {name}" for name in WEATHER_MEASURES)
    )
    return (
        features.unpivot("label", list(WEATHER_MEASURES), "feature", "value")
        .groupBy("label", "feature")
        .agg(
            count("value").alias("filled"),
            count_if(isnull("value")).alias("missing"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("stddev"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
