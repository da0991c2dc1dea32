"""What :mod:`barolake.queries.analytics` returns, in DuckDB SQL."""

from barolake.queries.modelling_sql import DAILY_GENERAL_REPORT
from barolake.queries.shared_sql import (
    COUNTRIES,
    LATEST_POLLUTION,
    LATEST_WEATHER,
    POLLUTION,
    places,
)
from barolake.schemas import POLLUTANTS

_COUNTRY_MONTH_COLUMNS = """
    coalesce(country, 'unknown') AS country_code, date_trunc('month', recorded_day)::DATE AS month
"""

COUNTRY_MONTHLY_ROLLUP = f"""
SELECT CASE WHEN country_code IS NULL THEN 'all' WHEN month IS NULL THEN 'country'
            ELSE 'country_month' END AS level,
    country_code, month, count(DISTINCT location) AS locations, count(*) AS location_days,
    count(*) FILTER (rain > 0.5) AS wet_days, avg(avg_temperature) AS avg_temperature,
    avg(air_quality_index) AS air_quality_index, max(max_temperature) AS max_temperature,
    min(min_temperature) AS min_temperature
FROM (SELECT *, {_COUNTRY_MONTH_COLUMNS} FROM ({DAILY_GENERAL_REPORT}) LEFT JOIN {COUNTRIES} USING (location))
GROUP BY ROLLUP (country_code, month)
"""

WET_DRY_SPELLS = f"""
WITH kinds AS (SELECT *, if(rain > 0.5, 'wet', 'dry') AS kind FROM ({DAILY_GENERAL_REPORT})),
breaks AS (
    SELECT *, (lag(kind) OVER days = kind AND lag(recorded_day) OVER days = recorded_day - 1)
        IS NOT TRUE AS begins
    FROM kinds WINDOW days AS (PARTITION BY location ORDER BY recorded_day))
SELECT location, min(recorded_day) AS first_day, max(recorded_day) AS last_day, kind,
    count(*)::INT AS days, sum(rain) AS rain, max(max_rain) AS max_rain
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY location ORDER BY recorded_day) AS spell
      FROM breaks)
GROUP BY location, kind, spell
"""

WEATHER_POLLUTION_CORRELATION = f"""
WITH measures AS (
    SELECT *, unnest(['avg_temperature', 'humidity', 'pressure', 'wind_speed', 'rain']) AS measure,
        unnest([avg_temperature, humidity, pressure, wind_speed, coalesce(rain, 0)]) AS x
    FROM ({DAILY_GENERAL_REPORT})),
pairs AS (
    SELECT location, measure, x, unnest({list(POLLUTANTS)}) AS pollutant,
        unnest([{", ".join(f'"{name}"' for name in POLLUTANTS)}]) AS y
    FROM measures),
measured AS (
    SELECT location, measure, pollutant, count(*) AS days,
        if(count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL)
            AS correlation
    FROM pairs WHERE x IS NOT NULL AND y >= 0 GROUP BY ALL)
SELECT location, measure, pollutant, coalesce(days, 0) AS days, correlation
FROM (SELECT DISTINCT location, measure, pollutant FROM pairs)
LEFT JOIN measured USING (location, measure, pollutant)
"""

_VALID_MEANS = ", ".join(
    f"avg(components.{name}) FILTER (components.{name} >= 0) AS {name}"
    for name in ("pm2_5", "pm10", "no2", "o3")
)

POLLUTION_BY_CONDITION = f"""
WITH conditions AS (
    SELECT location, dt, unnest(if(len(names) > 0, names, ['none'])) AS condition_name
    FROM (SELECT *, list_distinct([lower(trim(c.main, ' ')) FOR c IN weather]) AS names
          FROM {LATEST_WEATHER}))
SELECT condition_name, count(*) AS observations,
    count(*) FILTER (main.aqi IN (4, 5)) AS poor_observations, {_VALID_MEANS}
FROM conditions JOIN {LATEST_POLLUTION} USING (location, dt)
GROUP BY ALL
"""

POLLUTION_HOURLY_PROFILE = f"""
SELECT location, pollutant, hour(recorded_at)::INT AS hour_of_day, count(*) AS readings,
    avg(value) AS mean_value, median(value) AS median_value, max(value) AS max_value
FROM (SELECT *, unnest(['no2', 'o3', 'pm2_5']) AS pollutant,
          unnest([components.no2, components.o3, components.pm2_5]) AS value
      FROM {LATEST_POLLUTION})
WHERE value >= 0
GROUP BY ALL
"""

POLLUTION_ROLLING_MEANS = f"""
SELECT location, hour_start,
    avg(o3) OVER eight AS o3_8h, count(o3) OVER eight::INT AS o3_hours,
    avg(pm2_5) OVER whole_day AS pm2_5_24h, count(pm2_5) OVER whole_day::INT AS pm2_5_hours
FROM (SELECT location, hour_start, avg(components.o3) FILTER (components.o3 >= 0) AS o3,
          avg(components.pm2_5) FILTER (components.pm2_5 >= 0) AS pm2_5
      FROM {LATEST_POLLUTION} GROUP BY ALL)
WINDOW eight AS (PARTITION BY location ORDER BY hour_start RANGE INTERVAL 7 HOUR PRECEDING),
    whole_day AS (PARTITION BY location ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
"""

MOST_POLLUTED_LOCATIONS = f"""
SELECT country_code, month,
    row_number() OVER (PARTITION BY country_code, month ORDER BY poor_hours DESC, location)::INT
        AS place,
    location, hours, poor_hours, mean_index
FROM (SELECT location, {_COUNTRY_MONTH_COLUMNS}, count(DISTINCT hour_start) AS hours,
          count(DISTINCT hour_start) FILTER (main.aqi >= 4) AS poor_hours,
          avg(main.aqi) AS mean_index
      FROM {LATEST_POLLUTION} LEFT JOIN {COUNTRIES} USING (location)
      WHERE main.aqi BETWEEN 1 AND 5 GROUP BY ALL)
QUALIFY place <= 5
"""

WIND_ROSE = f"""
SELECT location,
    if(wind.speed = 0, 'calm',
       ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][(wind.deg + 22) // 45 + 1]) AS sector,
    count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY location) AS share,
    avg(wind.speed) AS mean_speed, max(wind.gust) AS max_gust
FROM {LATEST_WEATHER}
WHERE wind.speed >= 0 AND wind.deg BETWEEN 0 AND 360
GROUP BY 1, 2
"""

TEMPERATURE_ANOMALIES = f"""
SELECT *, (temp - usual_temp) / spread AS z_score
FROM (SELECT location, dt, main.temp, avg(main.temp) OVER usual AS usual_temp,
          stddev_samp(main.temp) OVER usual AS spread
      FROM {LATEST_WEATHER} WINDOW usual AS (PARTITION BY location, hour(recorded_at))
      QUALIFY count(DISTINCT main.temp) OVER usual > 1)
WHERE abs(z_score) > 2.5
"""

_DISTANCES = f"""(
    SELECT a.location, b.location AS neighbor,
        2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)))
            AS distance_km
    FROM {places()} a JOIN {places()} b
        ON b.lat BETWEEN a.lat - 1 AND a.lat + 1 AND a.location != b.location
)"""

NEAREST_LOCATIONS = f"""
SELECT location,
    row_number() OVER (PARTITION BY location ORDER BY round(distance_km * 1000), neighbor)::INT
        AS place,
    neighbor, distance_km
FROM {_DISTANCES} WHERE distance_km <= 100
QUALIFY place <= 3
"""

RAIN_SYSTEMS = f"""
WITH RECURSIVE
wet AS (
    SELECT location, recorded_day, row_number() OVER (ORDER BY recorded_day, location) AS id
    FROM ({DAILY_GENERAL_REPORT}) WHERE rain > 0.5),
nearby AS (
    SELECT location, neighbor FROM {_DISTANCES} WHERE distance_km <= 30
    UNION ALL SELECT DISTINCT location, location FROM wet),
links AS (
    SELECT a.id, b.id AS other
    FROM wet a JOIN nearby USING (location)
    JOIN wet b ON b.location = neighbor AND abs(a.recorded_day - b.recorded_day) <= 1),
reach AS (
    SELECT id, id AS origin FROM wet
    UNION SELECT other, origin FROM reach JOIN links USING (id) WHERE origin < other)
SELECT w.location, w.recorded_day, o.recorded_day AS system_day, o.location AS system_location,
    count(*) OVER members AS system_size,
    count(DISTINCT w.location) OVER members AS system_locations
FROM (SELECT id, min(origin) AS origin FROM reach GROUP BY id)
JOIN wet w USING (id) JOIN wet o ON o.id = origin
WINDOW members AS (PARTITION BY origin)
"""

# Sorted readings used to validate the approximate percentiles.
SORTED_READINGS = f"""
SELECT location, pollutant, list(value ORDER BY value) AS readings
FROM (UNPIVOT (SELECT location, components.* FROM {POLLUTION})
      ON COLUMNS(* EXCLUDE location) INTO NAME pollutant VALUE value)
WHERE value >= 0
GROUP BY ALL
"""
