"""Names and declared schemas of the lake's inputs."""

WEATHER = "weather"
AIR_POLLUTION = "air_pollution"
FEEDS = (WEATHER, AIR_POLLUTION)

POLLUTANTS = ("co", "nh3", "no", "no2", "o3", "pm10", "pm2_5", "so2")

# Daily weather measures, also used as the feature columns of the training table.
WEATHER_MEASURES = (
    "clouds",
    "temperature_feels_like",
    "avg_temperature",
    "max_temperature",
    "min_temperature",
    "humidity",
    "pressure",
    "degrees",
    "wind_gusts",
    "wind_speed",
    "rain",
    "max_rain",
)

# Lineage columns added to every record during ingestion.
LINEAGE_COLUMNS = ("source", "ingestion_id", "ingested_at")
_LINEAGE_FIELDS = ", ".join(f"{name} string" for name in LINEAGE_COLUMNS)

WEATHER_READINGS_SCHEMA = """
    dt bigint,
    main struct<temp: double, feels_like: double, temp_min: double, temp_max: double,
                pressure: int, humidity: int>,
    wind struct<speed: double, deg: int, gust: double>,
    clouds struct<`all`: int>,
    rain struct<`1h`: double>
"""
WEATHER_CONDITION_SCHEMA = (
    "struct<id: int, main: string, description: string, icon: string>"
)
WEATHER_RECORD_SCHEMA = f"{WEATHER_READINGS_SCHEMA}, weather array<{WEATHER_CONDITION_SCHEMA}>, {_LINEAGE_FIELDS}"

POLLUTION_RECORD_SCHEMA = f"""
    dt bigint,
    main struct<aqi: int>,
    components struct<co: double, no: double, no2: double, o3: double, so2: double,
                      pm2_5: double, pm10: double, nh3: double>,
    {_LINEAGE_FIELDS}
"""

FEED_RECORD_SCHEMAS = {
    WEATHER: WEATHER_RECORD_SCHEMA,
    AIR_POLLUTION: POLLUTION_RECORD_SCHEMA,
}
# These schemas omit the weather conditions array, where a malformed element could break parsing.
FEED_READINGS_SCHEMAS = {
    WEATHER: WEATHER_READINGS_SCHEMA,
    AIR_POLLUTION: POLLUTION_RECORD_SCHEMA,
}

GEOCODE_CANDIDATES_SCHEMA = "array<struct<name: string, lat: double, lon: double>>"

TABLE_SCHEMAS = {
    "weather_records": f"path string, {WEATHER_RECORD_SCHEMA}",
    "pollution_records": f"path string, {POLLUTION_RECORD_SCHEMA}",
    "raw_files": "path string, modified_at timestamp_ntz, content string",
    "history_pages": """
        page_id bigint, endpoint string, lat double, lon double, start_dt bigint,
        called_at timestamp_ntz, http_status int, body string
    """,
    "lake_listing": """
        destination string, path string, is_directory boolean, size_bytes bigint,
        modified_at timestamp_ntz
    """,
    "locations": "search_name string, name string, country_code string, lat double, lon double",
    "geocode_responses": f"search_text string, candidates {GEOCODE_CANDIDATES_SCHEMA}",
    "ingest_requests": """
        request_id bigint, requested_at timestamp_ntz, run_id string, start_date string,
        end_date string, endpoints array<string>, destinations array<string>
    """,
    "cost_lines": """
        usage_date date, resource_type string, cost double, resource_name string, tags string
    """,
    "feed_endpoints": """
        endpoint string, url string, extra_params array<struct<name: string, value: string>>
    """,
    "resource_categories": "resource_type string, category string",
}
