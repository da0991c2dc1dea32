"""DuckDB subqueries shared by the reference SQL of several queries.

The reference SQL favors readability and uses joins and windows that would not scale. It is only
used to validate the results of the Spark plans.
"""

LOCATION = r"regexp_replace(split_part(path, '/', -1), '\.json$', '')"
SLUG = "replace(lower(search_name), ' ', '_')"
TIME = "make_timestamp(dt * 1000000)"
DAY = f"{TIME}::DATE"
HOUR = f"date_trunc('hour', {TIME})"

_LOCATION_TIME_COLUMNS = f"""
    {LOCATION} AS location, {TIME} AS recorded_at, {DAY} AS recorded_day, {HOUR} AS hour_start
"""
_IS_LATEST = "row_number() OVER (PARTITION BY location, dt ORDER BY ingested_at DESC, path DESC) = 1"

WEATHER = f"(SELECT *, {_LOCATION_TIME_COLUMNS} FROM weather_records)"
POLLUTION = f"(SELECT *, {_LOCATION_TIME_COLUMNS} FROM pollution_records)"
LATEST_WEATHER = f"(SELECT * FROM {WEATHER} QUALIFY {_IS_LATEST})"
LATEST_POLLUTION = f"(SELECT * FROM {POLLUTION} QUALIFY {_IS_LATEST})"

BOTH_FEEDS = f"""(
    SELECT *, {_LOCATION_TIME_COLUMNS} FROM (
        SELECT 'weather' AS feed, path, dt, ingestion_id, ingested_at FROM weather_records
        UNION ALL
        SELECT 'air_pollution', path, dt, ingestion_id, ingested_at FROM pollution_records)
)"""

COUNTRIES = f"(SELECT {SLUG} AS location, min(country_code) AS country FROM locations GROUP BY 1)"


def places(locations_table: str = "locations") -> str:
    """Build a subquery that returns one coordinate pair per location."""
    return f"""(
        SELECT {SLUG} AS location, lat, lon FROM {locations_table}
        WHERE lat IS NOT NULL AND lon IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {SLUG} ORDER BY lat, lon) = 1
    )"""


def to_celsius_sql(kelvin: str) -> str:
    """Build SQL that converts Kelvin to Celsius using 32-bit floats."""
    return f"(({kelvin})::FLOAT - 273.15::FLOAT)"


def rain_class(total_rain: str, max_rain: str) -> str:
    """Build SQL that classifies daily rainfall by its total and peak intensity."""
    return f"""
        CASE WHEN ({total_rain} > 0.5) IS NOT TRUE THEN 'dry'
             WHEN {max_rain} > 7.5 THEN 'intense'
             WHEN {max_rain} > 2.5 THEN 'moderate'
             WHEN {max_rain} >= 0 THEN 'light' END"""


def _all_have_dt_sql(array: str) -> str:
    has_integer_dt = (
        "coalesce(json_type(element, '$.dt') IN ('BIGINT', 'UBIGINT'), false)"
    )
    return f"len(list_filter(json_extract({array}, '$[*]'), lambda element: NOT {has_integer_dt})) = 0"


VALIDATED_FILES = rf"""(
    SELECT *,
        CASE WHEN NOT regexp_full_match(path, 'raw/[^/]+/[^/]+/[^/]+\.json') THEN 'ignored'
             WHEN document IS NULL THEN 'malformed'
             WHEN json_type(document) != 'ARRAY' THEN 'not_array'
             WHEN NOT {_all_have_dt_sql("document")} THEN 'bad_record'
             ELSE 'sound' END AS status
    FROM (SELECT path, if(json_valid(content), content, NULL) AS document FROM raw_files)
)"""

FILE_RECORDS = f"""(
    SELECT *, split_part(path, '/', 2) AS feed, split_part(path, '/', 3) AS folder,
        (record ->> 'dt')::BIGINT AS dt
    FROM (SELECT path, unnest(json_extract(document, '$[*]')) AS record
          FROM {VALIDATED_FILES} WHERE status = 'sound')
)"""

VALIDATED_PAGES = f"""(
    SELECT *, json_extract(items, '$[*]') AS records,
        coalesce(http_status = 200 AND json_type(items) = 'ARRAY' AND {_all_have_dt_sql("items")}, false)
            AS sound
    FROM (SELECT *, json_extract(if(json_valid(body), body, NULL), '$.list') AS items
          FROM history_pages)
)"""

PAGE_RECORDS = f"""(
    SELECT *, (record ->> 'dt')::BIGINT AS dt
    FROM (SELECT endpoint, lat, lon, page_id, start_dt, unnest(records) AS record,
              generate_subscripts(records, 1) AS position
          FROM {VALIDATED_PAGES} WHERE sound)
)"""


def json_number_sql(json_path: str) -> str:
    """Build SQL that extracts the number at ``json_path`` in ``record``, or null if not numeric."""
    is_number = f"json_type(record, '{json_path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, try_cast(record ->> '{json_path}' AS DOUBLE), NULL)"


def converted(expr: str, target_type: str) -> str:
    """Build SQL that casts a staged string to ``INT`` or ``FLOAT``, or null if the cast fails."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    number = (
        f"try_cast(if(regexp_full_match({expr}, '{pattern}'), {expr}, NULL) AS DOUBLE)"
    )
    cast_input = (
        f"round({number})"
        if target_type == "INT"
        else f"if(isfinite({number}), {number}, NULL)"
    )
    return f"try_cast({cast_input} AS {target_type})"
