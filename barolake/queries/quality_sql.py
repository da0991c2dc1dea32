"""What :mod:`barolake.queries.quality` returns, in DuckDB SQL."""

from barolake.queries.modelling_sql import LABELLED_REPORT
from barolake.queries.shared_sql import (
    BOTH_FEEDS,
    LATEST_POLLUTION,
    LATEST_WEATHER,
    to_celsius_sql,
)
from barolake.schemas import POLLUTANTS, WEATHER_MEASURES

_VALID_RANGES = {
    ("weather", "weather_records"): {
        "BETWEEN 180 AND 340": [
            "main.temp",
            "main.feels_like",
            "main.temp_min",
            "main.temp_max",
        ],
        "BETWEEN 850 AND 1100": ["main.pressure"],
        "BETWEEN 0 AND 100": ["main.humidity", 'clouds."all"'],
        "BETWEEN 0 AND 360": ["wind.deg"],
        ">= 0": ["wind.speed", "wind.gust", 'rain."1h"'],
    },
    ("air_pollution", "pollution_records"): {
        "BETWEEN 1 AND 5": ["main.aqi"],
        ">= 0": [f'components."{name}"' for name in POLLUTANTS],
    },
}

MEASUREMENT_RANGE_VALIDATION = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, path, dt, replace('{field}', '"', '') AS field,
            {field}::DOUBLE AS value
        FROM {table} WHERE NOT ({field} {range_condition})"""
    for (feed, table), ranges in _VALID_RANGES.items()
    for range_condition, fields in ranges.items()
    for field in fields
)

REPEATED_OBSERVATIONS = f"""
SELECT feed, location, dt, count(*) AS records, count(DISTINCT (path, ingested_at)) AS versions,
    count(DISTINCT path) AS files, count(DISTINCT ingestion_id) AS runs,
    last(ingestion_id ORDER BY ingested_at, path) AS latest_ingestion_id
FROM {BOTH_FEEDS}
GROUP BY ALL HAVING count(*) > 1
"""

FEED_COVERAGE = f"""
SELECT location, recorded_day, weather_hours, pollution_hours,
    weather_times + pollution_times - times AS shared_times,
    times - pollution_times AS weather_only, times - weather_times AS pollution_only,
    weather_hours = 24 AND pollution_hours = 24 AS complete
FROM (
    SELECT location, recorded_day, count(DISTINCT dt) AS times,
        count(DISTINCT dt) FILTER (feed = 'weather') AS weather_times,
        count(DISTINCT dt) FILTER (feed != 'weather') AS pollution_times,
        count(DISTINCT hour_start) FILTER (feed = 'weather') AS weather_hours,
        count(DISTINCT hour_start) FILTER (feed != 'weather') AS pollution_hours
    FROM {BOTH_FEEDS} GROUP BY ALL)
"""

OBSERVATION_GAPS = f"""
SELECT *, date_diff('second', last_seen, next_seen) AS gap_seconds,
    date_sub('hour', date_trunc('hour', last_seen), date_trunc('hour', next_seen)) - 1
        AS missing_hours
FROM (SELECT feed, location, recorded_at AS last_seen,
          lead(recorded_at) OVER (PARTITION BY feed, location ORDER BY dt) AS next_seen
      FROM {BOTH_FEEDS})
WHERE gap_seconds > 3600
"""

HOURLY_GAP_FILL = f"""
WITH observed AS (
    SELECT location, hour_start, avg(main.temp) AS temp, count(*) AS records, false AS filled
    FROM {LATEST_WEATHER} WHERE main.temp BETWEEN 180 AND 340 GROUP BY 1, 2),
spans AS (
    SELECT *, lead(temp) OVER hours AS next_temp,
        date_diff('hour', hour_start, lead(hour_start) OVER hours) AS span
    FROM observed WINDOW hours AS (PARTITION BY location ORDER BY hour_start))
SELECT * FROM observed
UNION ALL
SELECT location, hour_start + to_hours(step),
    (temp * (span - step) + next_temp * step) / span, 0, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM spans WHERE span <= 7)
"""

WEATHER_POLLUTION_ASOF_JOIN = f"""
SELECT w.location, w.dt, w.main.temp, p.dt AS pollution_dt, p.main.aqi, p.components.pm2_5
FROM {LATEST_WEATHER} w
LEFT JOIN {LATEST_POLLUTION} p ON p.location = w.location AND p.dt BETWEEN w.dt - 10800 AND w.dt
QUALIFY row_number() OVER (PARTITION BY w.location, w.dt ORDER BY p.dt DESC) = 1
"""

INGESTION_RUN_AUDIT = f"""
SELECT feed, ingestion_id, count(*) AS records, count(DISTINCT path) AS files,
    count(DISTINCT location) AS locations, min(recorded_day) AS first_day,
    max(recorded_day) AS last_day, min(arrival) AS started_at, max(arrival) AS ended_at,
    count(*) FILTER (arrival::DATE > recorded_day + 1) AS late_records
FROM (SELECT *, try_cast(ingested_at AS TIMESTAMP) AS arrival FROM {BOTH_FEEDS})
GROUP BY ALL
"""

DAILY_REPORT_CLEANED = f"""
WITH means AS (
    SELECT location, recorded_day,
        avg({to_celsius_sql("main.temp")}) FILTER (main.temp BETWEEN 180 AND 340) AS avg_temperature,
        avg(main.humidity) FILTER (main.humidity BETWEEN 0 AND 100) AS humidity
    FROM {LATEST_WEATHER} GROUP BY ALL),
totals AS (
    SELECT location, recorded_day, sum(peak) AS rain
    FROM (SELECT location, recorded_day, hour_start, max(rain."1h") FILTER (rain."1h" >= 0) AS peak
          FROM {LATEST_WEATHER} GROUP BY ALL)
    GROUP BY ALL),
air AS (
    SELECT location, recorded_day,
        avg(components.pm2_5) FILTER (components.pm2_5 >= 0) AS pm2_5,
        avg(components.no2) FILTER (components.no2 >= 0) AS no2,
        avg(main.aqi) FILTER (main.aqi BETWEEN 1 AND 5) AS air_quality_index
    FROM {LATEST_POLLUTION} GROUP BY ALL)
SELECT * FROM means JOIN totals USING (location, recorded_day)
FULL JOIN air USING (location, recorded_day)
"""

RAIN_LABEL_AUDIT = f"""
SELECT location, rain_prediction AS label, count(*) AS days,
    count(*) / sum(count(*)) OVER (PARTITION BY location) AS share,
    count(*) FILTER (label_day = recorded_day + 1) AS next_day,
    count(*) FILTER (label_day > recorded_day + 1) AS across_gap,
    count(*) FILTER (label_day IS NULL) AS no_outcome
FROM ({LABELLED_REPORT})
GROUP BY 1, 2
"""

RAIN_FEATURE_PROFILE = f"""
SELECT label, feature, count(value) AS filled, count(*) - count(value) AS missing,
    avg(value) AS mean_value, stddev_samp(value) AS stddev, min(value) AS min_value,
    max(value) AS max_value
FROM (SELECT rain_prediction AS label, unnest({list(WEATHER_MEASURES)}) AS feature,
          unnest([{", ".join(f"{name}::DOUBLE" for name in WEATHER_MEASURES)}]) AS value
      FROM ({LABELLED_REPORT}))
GROUP BY ALL
"""

# Exact distinct counts, used to validate the approximate counts.
DISTINCT_OBSERVATIONS = f"""
SELECT feed, level, period, count(*) AS records, count(DISTINCT location) AS locations,
    count(DISTINCT (location, dt)) AS observations
FROM (SELECT *, unnest(['day', 'month', 'all']) AS level,
          unnest([recorded_day::VARCHAR, strftime(recorded_day, '%Y-%m'), 'all']) AS period
      FROM {BOTH_FEEDS})
GROUP BY ALL
"""
