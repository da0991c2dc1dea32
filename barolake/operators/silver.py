"""Silver models: typed hourly tables built from the flat tables of the two feeds.

Inputs are bronze tables of string columns, or flattened records that are already typed. With
``strict``, an invalid cast fails the query; otherwise it yields null. Duplicate records and
out-of-range values are retained.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from barolake.functions.casts import TEXT_CONVERTERS, fail_on_invalid_cast
from barolake.functions.columns import alias_columns
from barolake.functions.keys import extract_location, observation_key, split_record_id
from barolake.functions.measures import celsius
from barolake.functions.times import CALENDAR_SECONDS, parse_iso_time, utc_time
from barolake.operators.joins import join_aggregate, skewed_left_join
from barolake.schemas import AIR_POLLUTION, POLLUTANTS, WEATHER, WEATHER_MEASURES


class Measure(NamedTuple):
    """The source column and target type of a silver measure."""

    column: str
    type: str
    kelvin: bool = False


MEASURES = {
    WEATHER: {
        "clouds": Measure("clouds__all", "int"),
        "humidity": Measure("main__humidity", "int"),
        "pressure": Measure("main__pressure", "int"),
        "degrees": Measure("wind__deg", "int"),
        "wind_gusts": Measure("wind__gust", "float"),
        "wind_speed": Measure("wind__speed", "float"),
        "rain": Measure("rain__1h", "float"),
        "temperature_feels_like": Measure("main__feels_like", "float", kelvin=True),
        "avg_temperature": Measure("main__temp", "float", kelvin=True),
        "max_temperature": Measure("main__temp_max", "float", kelvin=True),
        "min_temperature": Measure("main__temp_min", "float", kelvin=True),
    },
    AIR_POLLUTION: {
        **{name: Measure(f"components__{name}", "float") for name in POLLUTANTS},
        "air_quality_index": Measure("main__aqi", "int"),
    },
}

# Silver table columns. Downstream consumers depend on this order.
_WEATHER_COLUMNS = """
    clouds humidity pressure source degrees wind_gusts wind_speed rain ingested_at ingestion_id
    staged_id staged_at file_path temperature_feels_like avg_temperature max_temperature
    min_temperature recorded_at location weather_id
""".split()
_POLLUTION_COLUMNS = """
    co nh3 no no2 o3 pm10 pm2_5 so2 air_quality_index file_path source ingestion_id ingested_at
    staged_id staged_at recorded_at location air_pollution_id
""".split()


def cast_measure(df: DataFrame, measure: Measure, strict: bool = False) -> Column:
    """Convert a measure to its silver type and unit, or return null if its column is missing."""
    source_type = dict(df.dtypes).get(measure.column)
    if source_type is None:
        return lit(None).cast(measure.type)
    if source_type == "string":
        value = TEXT_CONVERTERS[measure.type](measure.column)
        if strict:
            value = fail_on_invalid_cast(
                value, measure.column, f"{measure.column} is no {measure.type}"
            )
    else:
        value = expr(f"CAST({measure.column} AS {measure.type})")
    return celsius(value) if measure.kelvin else value


def observations(df: DataFrame, feed: str, strict: bool = False) -> DataFrame:
    """Add a feed's typed measures, ``location`` and ``recorded_at`` to its flat table."""
    measures = {
        name: cast_measure(df, measure, strict)
        for name, measure in MEASURES[feed].items()
    }
    dt = col("dt").cast("bigint")
    if not strict:
        dt = when(dt.between(*CALENDAR_SECONDS), dt)
    return df.withColumns(
        measures | {"location": extract_location("path"), "recorded_at": utc_time(dt)}
    )


def _with_lineage(df: DataFrame, key_name: str, strict: bool) -> DataFrame:
    timestamps = {
        name: _parse_timestamp(name, strict) for name in ("ingested_at", "staged_at")
    }
    return df.withColumns(
        {
            "file_path": col("path"),
            key_name: observation_key("location", "dt"),
            **timestamps,
        }
    )


def _parse_timestamp(name: str, strict: bool) -> Column:
    parsed = parse_iso_time(name)
    return (
        fail_on_invalid_cast(parsed, name, f"{name} is no ISO time")
        if strict
        else parsed
    )


def parse_weather(weather: DataFrame, strict: bool = False) -> DataFrame:
    """Return typed weather records in Celsius, with location, observation key and lineage."""
    typed = observations(weather, WEATHER, strict)
    return _with_lineage(typed, "weather_id", strict).select(*_WEATHER_COLUMNS)


def parse_pollution(pollution: DataFrame, strict: bool = False) -> DataFrame:
    """Return typed pollutants and air quality index, with location, observation key and lineage."""
    typed = observations(pollution, AIR_POLLUTION, strict)
    return _with_lineage(typed, "air_pollution_id", strict).select(*_POLLUTION_COLUMNS)


def parse_conditions(conditions: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per weather condition, with its observation key as ``parent_id``.

    Here ``weather_id`` is the condition code, not an observation key.
    """
    file_name, dt = split_record_id("parent_id")
    return (
        conditions.withColumns({"file_name": file_name, "dt": dt})
        .select(
            col("id").cast("string").alias("weather_id"),
            *alias_columns(weather_name="main", weather_description="description"),
            "icon",
            col("parent_id").alias("path_and_dt"),
            "staged_id",
            *alias_columns(
                staged_at=_parse_timestamp("staged_at", strict),
                location=extract_location("file_name"),
            ),
            "dt",
        )
        .withColumn("parent_id", observation_key("location", "dt"))
    )


def extract_conditions(records: DataFrame) -> DataFrame:
    """Build the input to :func:`collapse_conditions` from nested records without an explode."""
    return records.select(
        observation_key(extract_location("path"), "dt").alias("parent_id"),
        expr("array_max(weather.main) AS weather_name"),
        expr("array_max(weather.description) AS weather_description"),
    )


def collapse_conditions(conditions: DataFrame) -> DataFrame:
    """Return the max condition name and, independently, the max description per observation."""
    columns = ("weather_name", "weather_description")
    return conditions.groupBy("parent_id").agg(
        *(F.max(name).alias(name) for name in columns)
    )


def enrich_weather(weather: DataFrame, conditions: DataFrame) -> DataFrame:
    """Join one condition name and description to each parsed weather row, dropping lineage."""
    aggregated = collapse_conditions(conditions).withColumnRenamed(
        "parent_id", "weather_id"
    )
    measures = [name for name in WEATHER_MEASURES if name in MEASURES[WEATHER]]
    hourly = weather.select("weather_id", "location", "recorded_at", *measures)
    return join_aggregate(hourly, aggregated, ["weather_id"])


def join_pollution(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Left join weather to pollution on timestamp and location, adding a ``matched`` flag.

    Duplicate keys on either side fan out, and unmatched pollution rows are dropped.
    """
    join_keys = ["recorded_at", "location"]
    return skewed_left_join(
        weather, pollution.select(*join_keys, *MEASURES[AIR_POLLUTION]), join_keys
    )
