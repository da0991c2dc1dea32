"""What :mod:`barolake.queries.modelling` returns, in DuckDB SQL."""

from barolake.queries.shared_sql import POLLUTION, WEATHER, to_celsius_sql, rain_class
from barolake.schemas import POLLUTANTS, WEATHER_MEASURES

_STAGING_AUDIT_COLUMNS = (
    "'stage-1' AS staged_id, TIMESTAMP '2025-12-08 03:00:00' AS staged_at"
)
_INGESTED_AT = "try_cast(ingested_at AS TIMESTAMP) AS ingested_at"
_FEATURES = ", ".join(WEATHER_MEASURES)
_POLLUTION_MEASURES = (*POLLUTANTS, "air_quality_index")


def _avg_columns_sql(*columns: str) -> str:
    return ", ".join(f'avg("{column}") AS "{column}"' for column in columns)


WEATHER_PARSED = f"""
SELECT clouds."all" AS clouds, main.humidity, main.pressure, source, wind.deg AS degrees,
    wind.gust::FLOAT AS wind_gusts, wind.speed::FLOAT AS wind_speed, rain."1h"::FLOAT AS rain,
    {_INGESTED_AT}, ingestion_id, {_STAGING_AUDIT_COLUMNS}, path AS file_path,
    {to_celsius_sql("main.feels_like")} AS temperature_feels_like,
    {to_celsius_sql("main.temp")} AS avg_temperature,
    {to_celsius_sql("main.temp_max")} AS max_temperature,
    {to_celsius_sql("main.temp_min")} AS min_temperature,
    recorded_at, location, concat(location, '-', dt) AS weather_id
FROM {WEATHER}
"""

WEATHER_CONDITIONS_PARSED = f"""
SELECT element.id::VARCHAR AS weather_id, element.main AS weather_name,
    element.description AS weather_description, element.icon, concat(path, '-', dt) AS path_and_dt,
    {_STAGING_AUDIT_COLUMNS}, location, dt::VARCHAR AS dt, concat(location, '-', dt) AS parent_id
FROM (SELECT path, dt, location, unnest(weather) AS element FROM {WEATHER})
"""

AIR_POLLUTION_PARSED = f"""
SELECT {", ".join(f'components."{name}"::FLOAT AS "{name}"' for name in POLLUTANTS)},
    main.aqi AS air_quality_index, path AS file_path, source, ingestion_id, {_INGESTED_AT},
    {_STAGING_AUDIT_COLUMNS}, recorded_at, location, concat(location, '-', dt) AS air_pollution_id
FROM {POLLUTION}
"""

WEATHER_RICH = f"""
WITH conditions AS ({WEATHER_CONDITIONS_PARSED})
SELECT weather_id, location, recorded_at, {_FEATURES.removesuffix(", max_rain")},
    (SELECT max(c.weather_name) FROM conditions c WHERE parent_id = w.weather_id) AS weather_name,
    (SELECT max(c.weather_description) FROM conditions c WHERE parent_id = w.weather_id)
        AS weather_description
FROM ({WEATHER_PARSED}) w
"""

_JOINED_FEEDS = f"({WEATHER_PARSED}) LEFT JOIN ({AIR_POLLUTION_PARSED}) USING (location, recorded_at)"

WEATHER_POLLUTION_JOIN = f"""
SELECT location, recorded_at, avg_temperature, humidity, wind_speed, rain,
    air_pollution_id IS NOT NULL AS matched, {", ".join(f'"{name}"' for name in _POLLUTION_MEASURES)}
FROM {_JOINED_FEEDS}
"""

DAILY_GENERAL_REPORT = f"""
SELECT location, CAST(recorded_at AS DATE) AS recorded_day,
    {_avg_columns_sql("clouds", "temperature_feels_like", "avg_temperature")},
    max(max_temperature) AS max_temperature, min(min_temperature) AS min_temperature,
    {_avg_columns_sql("humidity", "pressure", "degrees", "wind_gusts", "wind_speed")},
    sum(rain) AS rain, max(rain) AS max_rain, {_avg_columns_sql(*_POLLUTION_MEASURES)}
FROM {_JOINED_FEEDS}
GROUP BY ALL
"""

LABELLED_REPORT = f"""
SELECT *, lead(recorded_day) OVER days AS label_day,
    {rain_class("lead(rain) OVER days", "lead(max_rain) OVER days")} AS rain_prediction
FROM ({DAILY_GENERAL_REPORT})
WINDOW days AS (PARTITION BY location ORDER BY recorded_day)
"""

RAIN_PREDICTION = f"""
SELECT recorded_day, location, {_FEATURES}, rain_prediction FROM ({LABELLED_REPORT})
"""
