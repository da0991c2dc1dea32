"""The final tables of :mod:`barolake.queries.streams`, in DuckDB SQL."""

from barolake.queries.shared_sql import (
    FILE_RECORDS,
    LOCATION,
    POLLUTION,
    TIME,
    WEATHER,
    to_celsius_sql,
    converted,
    rain_class,
)

STREAM_STAGE_WEATHER = f"""
SELECT path, {LOCATION} AS location, {TIME} AS recorded_at,
    {to_celsius_sql(converted("record ->> '$.main.temp'", "FLOAT"))} AS avg_temperature,
    {converted("record ->> '$.main.humidity'", "INT")} AS humidity,
    {converted("record ->> '$.rain.1h'", "FLOAT")} AS rain,
    coalesce(json_array_length(record, '$.weather'), 0)::INT AS conditions
FROM {FILE_RECORDS} WHERE feed = 'weather'
"""

STREAM_DAILY_WEATHER = f"""
SELECT location, recorded_day, count(*) AS records, avg({to_celsius_sql("main.temp")}) AS avg_temperature,
    max({to_celsius_sql("main.temp_max")}) AS max_temperature,
    min({to_celsius_sql("main.temp_min")}) AS min_temperature, avg(main.humidity) AS humidity,
    sum(rain."1h"::FLOAT) AS rain, max(rain."1h"::FLOAT) AS max_rain
FROM {WEATHER}
GROUP BY ALL
"""

STREAM_DEDUP_POLLUTION = """
SELECT DISTINCT path, dt, ingested_at, ingestion_id, main.aqi, components.pm2_5, components.no2
FROM pollution_records
"""

STREAM_WEATHER_POLLUTION_JOIN = f"""
SELECT location, dt, w.main.temp, w.rain."1h" AS rain, p.path IS NOT NULL AS matched, p.main.aqi,
    p.components.pm2_5
FROM {WEATHER} w LEFT JOIN {POLLUTION} p USING (location, dt)
"""

STREAM_CURRENT_WEATHER = f"""
SELECT location, recorded_at, main.temp, main.humidity, wind.speed AS wind_speed, ingestion_id,
    recorded_day + 1 AS resume_day, count(*) OVER (PARTITION BY location) AS records
FROM {WEATHER}
QUALIFY row_number() OVER (PARTITION BY location ORDER BY dt DESC, ingested_at DESC, path DESC) = 1
"""

STREAM_RAIN_EPISODES = f"""
WITH rainy AS (
    SELECT *, coalesce(dt - lag(dt) OVER (PARTITION BY location ORDER BY dt) > 7200, true) AS begins
    FROM {WEATHER} WHERE rain."1h" > 0)
SELECT location, min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS records,
    max(rain."1h") AS peak_rain
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY location ORDER BY dt) AS episode FROM rainy)
GROUP BY location, episode
"""

STREAM_POLLUTION_ALERTS = f"""
SELECT location, time_bucket(INTERVAL 6 HOUR, recorded_at) - to_hours(back) AS window_start,
    count(*) AS records, avg(main.aqi) AS mean_index, max(main.aqi) AS max_index,
    max(components.pm2_5) AS max_pm2_5
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM {POLLUTION} WHERE main.aqi BETWEEN 1 AND 5)
GROUP BY ALL HAVING avg(main.aqi) >= 3
"""

STREAM_RAIN_LABELS = f"""
SELECT location, recorded_day, rain, max_rain, lead(recorded_day) OVER days AS label_day,
    {rain_class("lead(rain) OVER days", "lead(max_rain) OVER days")} AS rain_prediction
FROM ({STREAM_DAILY_WEATHER})
WINDOW days AS (PARTITION BY location ORDER BY recorded_day)
"""
