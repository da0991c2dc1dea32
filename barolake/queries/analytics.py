"""Analyses of weather and air quality."""

from pyspark.sql import DataFrame, SparkSession

from barolake.operators import air_quality, climate, nearest, series
from barolake.operators.locations import places
from barolake.operators.rain_systems import assign_rain_systems
from barolake.queries.modelling import daily_general_report
from barolake.sources.dataset import load, load_feeds


def country_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily report by country and month, with subtotals and a grand total."""
    locations = load(spark, data_dir, "locations")
    return climate.country_rollup(daily_general_report(spark, data_dir), locations)


def wet_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive wet or dry days for each location."""
    return climate.wet_and_dry_spells(daily_general_report(spark, data_dir))


def weather_pollution_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily weather measures with each pollutant, per location."""
    return climate.pollutant_correlations(daily_general_report(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of wind directions for each location."""
    return climate.wind_rose(load(spark, data_dir, "weather_records"))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers by z-score within each location and hour of day."""
    return climate.temperature_anomalies(load(spark, data_dir, "weather_records"))


def pollution_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate air quality by weather condition."""
    return air_quality.aggregate_by_condition(*load_feeds(spark, data_dir))


def pollution_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate NO2, ozone and PM2.5 readings by location and hour of day."""
    return air_quality.hourly_profile(load(spark, data_dir, "pollution_records"))


def pollution_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 8-hour ozone and 24-hour PM2.5 means for each location and hour."""
    return series.compute_rolling_pollution(load(spark, data_dir, "pollution_records"))


def most_polluted_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five locations by hours of poor air quality in each country and month."""
    locations = load(spark, data_dir, "locations")
    return air_quality.rank_most_polluted(
        load(spark, data_dir, "pollution_records"), locations
    )


def approx_pollutant_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles of each pollutant per location."""
    return air_quality.approximate_percentiles(
        load(spark, data_dir, "pollution_records")
    )


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's three nearest neighbours within 100 km."""
    return nearest.find_nearest_locations(places(load(spark, data_dir, "locations")))


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each wet day to a rain system."""
    locations = places(load(spark, data_dir, "locations"))
    return assign_rain_systems(daily_general_report(spark, data_dir), locations)
