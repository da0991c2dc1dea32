"""What :mod:`barolake.queries.layers` returns, in DuckDB SQL."""

from barolake.queries.ingestion_sql import INCREMENTAL_RECORDS
from barolake.queries.modelling_sql import DAILY_GENERAL_REPORT, LABELLED_REPORT
from barolake.queries.shared_sql import (
    BOTH_FEEDS,
    DAY,
    LATEST_WEATHER,
    POLLUTION,
    WEATHER,
    to_celsius_sql,
    converted,
    json_number_sql,
    rain_class,
)
from barolake.queries.staging_sql import UPDATED_RECORDS
from barolake.schemas import POLLUTANTS, WEATHER_MEASURES

_WEATHER_DAYS = f"(SELECT DISTINCT location, recorded_day FROM {WEATHER})"
_TABLE_ROWS = {
    ("silver", "weather_parsed"): WEATHER,
    (
        "silver",
        "weather__weather_parsed",
    ): f"(SELECT *, unnest(weather) FROM {WEATHER})",
    ("silver", "air_pollution_parsed"): POLLUTION,
    ("silver", "weather_rich"): WEATHER,
    ("gold", "daily_general_report"): _WEATHER_DAYS,
    ("ml", "rain_prediction"): _WEATHER_DAYS,
}

TRANSFORM_LAYERS = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count,
            count(DISTINCT location) AS locations, min(recorded_day) AS first_day,
            max(recorded_day) AS last_day
        FROM {source_sql}""" for (layer, name), source_sql in _TABLE_ROWS.items()
)

DAILY_RUN_END_TO_END = f"""
WITH fetched AS ({INCREMENTAL_RECORDS}),
weather_now AS (
    SELECT location, dt, main.temp AS kelvin, rain."1h"::FLOAT AS rain
    FROM {WEATHER} ANTI JOIN fetched USING (path)
    UNION ALL
    SELECT location, dt, {json_number_sql("$.main.temp")}, {json_number_sql("$.rain.1h")}::FLOAT
    FROM fetched WHERE endpoint = 'weather'),
pollution_now AS (
    SELECT location, dt, components.pm2_5::FLOAT AS pm2_5, main.aqi
    FROM {POLLUTION} ANTI JOIN fetched USING (path)
    UNION ALL
    SELECT location, dt, {json_number_sql("$.components.pm2_5")}::FLOAT,
        round({json_number_sql("$.main.aqi")})
    FROM fetched WHERE endpoint = 'air_pollution'),
report AS (
    SELECT location, {DAY} AS recorded_day, avg({to_celsius_sql("kelvin")}) AS avg_temperature,
        sum(rain) AS rain, max(rain) AS max_rain, avg(pm2_5) AS pm2_5, avg(aqi) AS air_quality_index
    FROM weather_now LEFT JOIN pollution_now USING (location, dt)
    GROUP BY ALL)
SELECT *, {rain_class("lead(rain) OVER days", "lead(max_rain) OVER days")} AS rain_prediction
FROM report
WINDOW days AS (PARTITION BY location ORDER BY recorded_day)
"""

SQL_MODEL = "SELECT count(*) AS recording_count FROM weather_records"

SQL_MODEL_CHAIN = f"""
SELECT location, count(*) AS days, sum(measured)::BIGINT AS hours, sum(poor)::BIGINT AS poor_hours,
    first(recorded_day ORDER BY poor DESC, recorded_day) AS worst_day
FROM (SELECT location, recorded_day, count(DISTINCT hour_start) AS measured,
          count(DISTINCT hour_start) FILTER (main.aqi >= 4) AS poor
      FROM {POLLUTION} GROUP BY ALL)
GROUP BY location
"""

OBSERVATION_UPSERT = f"""
SELECT location, dt, path, ingestion_id, ingested_at, main.temp, main.humidity, rain."1h" AS rain
FROM {LATEST_WEATHER}
"""

DAILY_REPORT_INCREMENTAL_MERGE = f"""
SELECT location, recorded_day, action, avg_temperature, humidity, rain, max_rain, pm2_5,
    air_quality_index
FROM ({DAILY_GENERAL_REPORT}) JOIN (
    SELECT location, recorded_day,
        CASE WHEN NOT bool_or(feed = 'weather' AND ingested_at < '2025-11-27') THEN 'inserted'
             WHEN max(ingested_at) >= '2025-11-27' THEN 'updated'
             ELSE 'untouched' END AS action
    FROM {BOTH_FEEDS} GROUP BY ALL
) USING (location, recorded_day)
"""

SQL_OVER_STORED_TABLES = f"""
SELECT location, coalesce(days, 0) AS report_days, coalesce(w.records, 0) AS observations,
    coalesce(p.records, 0) AS deliveries, (days IS NOT NULL)::BIGINT AS forecasts, mean_temp,
    mean_index, last_day + 1 AS forecast_day
FROM (
    SELECT location, count(DISTINCT recorded_day) AS days, count(*) AS records,
        avg(main.temp) AS mean_temp, max(recorded_day) AS last_day
    FROM {LATEST_WEATHER} GROUP BY ALL) w
FULL JOIN (
    SELECT location, count(*) AS records, avg(main.aqi) AS mean_index
    FROM (SELECT DISTINCT ON (path, dt, ingested_at) * FROM {POLLUTION}) GROUP BY ALL) p
USING (location)
"""


def _typed_struct_sql(name: str, **keys_by_type: str) -> str:
    """Build SQL that converts the JSON object ``name`` in ``record`` to a typed struct.

    ``keys_by_type`` maps each SQL type to a space-separated list of JSON keys.
    """
    fields = (
        f"'{key}': " + converted(f"(record ->> '$.{name}.{key}')", sql_type)
        for sql_type, keys in keys_by_type.items()
        for key in keys.split()
    )
    return f"{{{', '.join(fields)}}} AS {name}"


_EMPTY_LINEAGE_COLUMNS = "path, dt, '' AS source, '' AS ingestion_id, '' AS ingested_at"
_CHANGED_MEASURE_COUNT = " + ".join(
    f"""coalesce(abs(a."{name}"::DOUBLE - b."{name}") > 0.0001,
        (a."{name}" IS NULL) != (b."{name}" IS NULL))::INT"""
    for name in (*WEATHER_MEASURES, *POLLUTANTS, "air_quality_index")
)

REPORT_RESTATEMENTS = f"""
WITH updated AS MATERIALIZED {UPDATED_RECORDS},
afterwards AS (
    WITH weather_records AS (
        SELECT {_EMPTY_LINEAGE_COLUMNS}, {_typed_struct_sql("clouds", INT="all")}, {_typed_struct_sql("rain", FLOAT="1h")},
            {_typed_struct_sql("main", FLOAT="temp feels_like temp_min temp_max", INT="pressure humidity")},
            {_typed_struct_sql("wind", FLOAT="speed gust", INT="deg")}
        FROM updated WHERE feed = 'weather'),
    pollution_records AS (
        SELECT {_EMPTY_LINEAGE_COLUMNS}, {_typed_struct_sql("main", INT="aqi")},
            {_typed_struct_sql("components", FLOAT=" ".join(POLLUTANTS))}
        FROM updated WHERE feed = 'air_pollution')
    {LABELLED_REPORT})
SELECT location, recorded_day,
    CASE WHEN a.location IS NULL THEN 'added' WHEN b.location IS NULL THEN 'removed'
         WHEN {_CHANGED_MEASURE_COUNT} > 0 THEN 'restated'
         WHEN a.rain_prediction IS DISTINCT FROM b.rain_prediction THEN 'relabelled'
    END AS change_kind,
    {_CHANGED_MEASURE_COUNT} AS changed_measures, a.rain AS old_rain, b.rain AS new_rain,
    a.rain_prediction AS old_label, b.rain_prediction AS new_label
FROM ({LABELLED_REPORT}) a FULL JOIN afterwards b USING (location, recorded_day)
WHERE change_kind IS NOT NULL
"""
