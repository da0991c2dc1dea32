"""The silver, gold and ml models, computed directly from the saved records."""

from pyspark.sql import DataFrame, SparkSession

from barolake.operators import silver
from barolake.operators.daily_report import daily_report_from_records
from barolake.operators.flatten import flat_columns, flatten, with_audit_columns
from barolake.operators.rain_labels import training_table
from barolake.queries.settings import STAGING_RUN
from barolake.schemas import AIR_POLLUTION, POLLUTANTS, WEATHER
from barolake.sources.dataset import load, load_feeds


def weather_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed hourly weather in Celsius, with location, observation key and lineage."""
    flattened = flat_columns(load(spark, data_dir, "weather_records"))
    return silver.parse_weather(with_audit_columns(flattened, STAGING_RUN))


def weather_conditions_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reported weather condition, with its parent observation key."""
    conditions = flatten(load(spark, data_dir, "weather_records"), WEATHER)[
        "weather__weather"
    ]
    return silver.parse_conditions(with_audit_columns(conditions, STAGING_RUN))


def air_pollution_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed hourly pollutants and AQI, with location, observation key and lineage."""
    flattened = flat_columns(load(spark, data_dir, "pollution_records"))
    return silver.parse_pollution(with_audit_columns(flattened, STAGING_RUN))


def weather_rich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly weather with its conditions aggregated to one name and one description."""
    conditions = silver.extract_conditions(load(spark, data_dir, "weather_records"))
    return silver.enrich_weather(weather_parsed(spark, data_dir), conditions)


def weather_pollution_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join hourly weather to pollution readings on location and exact timestamp."""
    weather, pollution = map(flat_columns, load_feeds(spark, data_dir))
    weather_cols = (
        "location",
        "recorded_at",
        "avg_temperature",
        "humidity",
        "wind_speed",
        "rain",
    )
    joined = silver.join_pollution(
        silver.observations(weather, WEATHER).select(*weather_cols),
        silver.observations(pollution, AIR_POLLUTION),
    )
    return joined.select(*weather_cols, "matched", *POLLUTANTS, "air_quality_index")


def daily_general_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 21 daily weather and air-quality measures per location."""
    return daily_report_from_records(*load_feeds(spark, data_dir))


def rain_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: twelve same-day weather features and the next-day rain class."""
    return training_table(daily_general_report(spark, data_dir))
