"""What :mod:`barolake.queries.steps` returns, in DuckDB SQL."""

from barolake.queries.ingestion_sql import (
    LOCATIONS_GEOCODE_REFRESH,
    WEEK_START,
    fetched_records_sql,
)
from barolake.queries.layers_sql import SQL_MODEL
from barolake.queries.modelling_sql import (
    DAILY_GENERAL_REPORT,
    LABELLED_REPORT,
    WEATHER_CONDITIONS_PARSED,
)
from barolake.queries.shared_sql import (
    FILE_RECORDS,
    POLLUTION,
    SLUG,
    TIME,
    WEATHER,
    to_celsius_sql,
    converted,
    rain_class,
)
from barolake.schemas import POLLUTANTS


def _batches(endpoint: str, records: str) -> str:
    return f"""
        SELECT '{endpoint}' AS endpoint, try_cast(split_part(path, '/', 3) AS DATE) AS day,
            location, count(*) AS records, min(dt) AS first_dt, max(dt) AS last_dt
        FROM {records} GROUP BY path, location"""


def _typed(field: str, target_type: str) -> str:
    return converted(f"record ->> '$.{field}'", target_type)


LOCATIONS_SCAN = "SELECT search_name, name, country_code, lat, lon FROM locations"

GEOCODE_ENRICH = LOCATIONS_GEOCODE_REFRESH

LOCATIONS_WRITEBACK = f"SELECT * EXCLUDE (status) FROM ({LOCATIONS_GEOCODE_REFRESH})"

LOCATION_SLUG = f"""
SELECT search_name, {SLUG} AS slug, concat('raw/weather/2025-12-01/', slug, '.json') AS path
FROM locations
"""

INGEST_LINEAGE_STAMP = f"""
SELECT path, dt, 'SkyLedger' AS source, 'backfill-1' AS ingestion_id,
    '2025-12-08T02:00:00' AS ingested_at
FROM {fetched_records_sql(f"({LOCATIONS_GEOCODE_REFRESH})")} WHERE dt >= {WEEK_START}
"""

RAW_PARTITIONED_SINK = _batches("weather", WEATHER)

MULTI_DESTINATION_SINK = f"""
SELECT *, unnest(['cloud', 'local']) AS destination FROM ({_batches("air_pollution", POLLUTION)})
"""

PARQUET_TABLE_SINK = WEATHER_CONDITIONS_PARSED

STRINGIFY_LEAVES = f"""
SELECT {", ".join(f'components."{name}"::VARCHAR AS components__{name}' for name in POLLUTANTS)},
    dt::VARCHAR AS dt, ingested_at, ingestion_id, main.aqi::VARCHAR AS main__aqi, path, source
FROM pollution_records
"""

COMPOUND_ROW_ID = (
    "SELECT path, dt, concat(path, '-', dt) AS record_id FROM weather_records"
)

STAGE_AUDIT_STAMP = f"""
SELECT weather_description AS description, icon, weather_id AS id, weather_name AS main,
    path_and_dt AS parent_id, staged_id, '2025-12-08T03:00:00' AS staged_at
FROM ({WEATHER_CONDITIONS_PARSED})
"""

TYPED_CASTS = f"""
SELECT path, {TIME} AS recorded_at,
    {_typed("clouds.all", "INT")} AS clouds,
    {_typed("main.humidity", "INT")} AS humidity,
    {_typed("main.pressure", "INT")} AS pressure,
    {_typed("wind.deg", "INT")} AS degrees,
    {_typed("wind.gust", "FLOAT")} AS wind_gusts,
    {_typed("wind.speed", "FLOAT")} AS wind_speed,
    {_typed("rain.1h", "FLOAT")} AS rain,
    {to_celsius_sql(_typed("main.feels_like", "FLOAT"))} AS temperature_feels_like,
    {to_celsius_sql(_typed("main.temp", "FLOAT"))} AS avg_temperature,
    {to_celsius_sql(_typed("main.temp_max", "FLOAT"))} AS max_temperature,
    {to_celsius_sql(_typed("main.temp_min", "FLOAT"))} AS min_temperature
FROM {FILE_RECORDS} WHERE feed = 'weather'
"""

KELVIN_TO_CELSIUS = f"""
SELECT path, dt, main.temp AS kelvin, {to_celsius_sql("main.temp")} AS celsius FROM weather_records
"""

EPOCH_TO_TIMESTAMP = f"SELECT path, dt, recorded_at FROM {WEATHER}"

TIMESTAMP_TO_DAY = f"""
SELECT path, recorded_at, recorded_day, split_part(path, '/', 3) AS folder FROM {WEATHER}
"""

DAY_BOUNDS = """
SELECT request_id, requested_at::DATE + TIME '00:00:00' AS day_start,
    requested_at::DATE + TIME '23:59:59' AS day_end,
    requested_at::DATE - INTERVAL 1 SECOND AS default_end
FROM ingest_requests
"""

LOCATION_FROM_PATH = f"SELECT DISTINCT path, location FROM {WEATHER}"

OBSERVATION_KEY = (
    f"SELECT path, dt, concat(location, '-', dt) AS observation_key FROM {WEATHER}"
)

SPLIT_PARENT_KEY = f"""
SELECT path_and_dt AS parent_id, location, dt FROM ({WEATHER_CONDITIONS_PARSED})
"""

CONDITION_COLLAPSE = f"""
SELECT parent_id, max(COLUMNS('weather_(name|description)')) FROM ({WEATHER_CONDITIONS_PARSED})
GROUP BY ALL
"""

RECORDING_COUNT = SQL_MODEL

RAIN_LABEL = f"""
SELECT location, recorded_day, rain, max_rain, {rain_class("rain", "max_rain")} AS rain_class
FROM ({DAILY_GENERAL_REPORT})
"""

NEXT_DAY_LEAD = f"""
SELECT location, recorded_day, rain, max_rain, lead(recorded_day) OVER days AS label_day,
    lead(rain) OVER days AS next_rain, lead(max_rain) OVER days AS next_max_rain
FROM ({DAILY_GENERAL_REPORT})
WINDOW days AS (PARTITION BY location ORDER BY recorded_day)
"""

EXCLUDE_COLUMNS = LABELLED_REPORT
