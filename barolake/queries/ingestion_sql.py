"""What :mod:`barolake.queries.ingestion` returns, in DuckDB SQL."""

from barolake.queries.shared_sql import (
    VALIDATED_PAGES,
    DAY,
    LOCATION,
    PAGE_RECORDS,
    SLUG,
    WEATHER,
    json_number_sql,
    places,
)

WEEK_START, WEEK_END = 1764547200, 1765151999

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_FOLDER_DAY = "try_cast(split_part(path, '/', 3) AS DATE)"


def fetched_records_sql(locations_sql: str) -> str:
    """Build a subquery of deduplicated API records for the given locations through ``WEEK_END``."""
    return f"""(
        SELECT endpoint, location, dt, record, {DAY} AS day,
            concat('raw/', endpoint, '/', {DAY}, '/', location, '.json') AS path
        FROM {PAGE_RECORDS} JOIN {places(locations_sql)} USING (lat, lon)
        WHERE dt <= {WEEK_END} AND endpoint IN (SELECT endpoint FROM feed_endpoints)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY endpoint, location, dt ORDER BY page_id DESC, position DESC)
    )"""


def _parse_bound_sql(column: str) -> str:
    return rf"""
        CASE WHEN regexp_full_match({column}, '\d{{1,10}}')
                 THEN make_timestamp(try_cast({column} AS BIGINT) * 1000000)
             WHEN regexp_full_match({column}, '{_DATE_PATTERN}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 THEN try_cast({column} AS TIMESTAMP) END"""


LOCATIONS_GEOCODE_REFRESH = """
SELECT search_name, if(status = 'geocoded', hit.name, name) AS name, country_code,
    if(status = 'geocoded', hit.lat, lat) AS lat,
    if(status = 'geocoded', hit.lon, lon) AS lon, status
FROM (
    SELECT *, candidates[1] AS hit,
        CASE WHEN lat + lon IS NOT NULL THEN 'kept'
             WHEN candidates[1].lat + candidates[1].lon IS NOT NULL THEN 'geocoded'
             ELSE 'unresolved' END AS status
    FROM locations LEFT JOIN geocode_responses ON search_text = search_name || ',' || country_code)
"""

LAST_SAVED_DATE = f"""
SELECT destination, split_part(path, '/', 2) AS endpoint, min({_FOLDER_DAY}) AS first_day,
    max({_FOLDER_DAY}) AS last_day, count(*) AS saved_days
FROM lake_listing
WHERE is_directory AND regexp_full_match(path, 'raw/[^/]+/{_DATE_PATTERN}') AND {_FOLDER_DAY} IS NOT NULL
GROUP BY ALL
"""

INCREMENTAL_RECORDS = f"""
SELECT * FROM {fetched_records_sql(f"({LOCATIONS_GEOCODE_REFRESH})")}
WHERE day > (SELECT min(last_day) FROM ({LAST_SAVED_DATE}) WHERE destination = 'cloud')
"""

INGEST_INCREMENTAL = f"""
SELECT endpoint, day, location, count(*) AS records, min(dt) AS first_dt, max(dt) AS last_dt
FROM ({INCREMENTAL_RECORDS})
GROUP BY ALL
"""

INGEST_BACKFILL = f"""
SELECT unnest(['cloud', 'local']) AS destination, location, dt, path,
    {json_number_sql("$.main.aqi")} AS aqi, {json_number_sql("$.components.pm2_5")} AS pm2_5,
    'SkyLedger' AS source, 'backfill-1' AS ingestion_id
FROM {fetched_records_sql(f"({LOCATIONS_GEOCODE_REFRESH})")}
WHERE endpoint = 'air_pollution' AND dt >= {WEEK_START}
"""

_SAVED_FILES = rf"""(
    SELECT split_part(path, '/', 2) AS endpoint, {LOCATION} AS location, {_FOLDER_DAY} AS day
    FROM lake_listing
    WHERE destination = 'cloud' AND NOT is_directory AND size_bytes > 0
        AND regexp_full_match(path, 'raw/[^/]+/{_DATE_PATTERN}/[^/]+\.json')
)"""

_UNNEST_ENDPOINTS = "unnest((SELECT list(endpoint) FROM feed_endpoints)) AS endpoint"

INGEST_RESTART_PER_LOCATION = f"""
WITH resumed AS (
    SELECT endpoint, location, coalesce(max(day) + 1, DATE '2025-12-01') AS resumed_from
    FROM (SELECT location, {_UNNEST_ENDPOINTS} FROM {places()})
    LEFT JOIN {_SAVED_FILES} USING (endpoint, location)
    GROUP BY ALL)
SELECT r.*, count(dt) AS records, count(DISTINCT day) AS days, max(dt) AS last_dt
FROM resumed r
LEFT JOIN {fetched_records_sql("locations")} f
    ON f.endpoint = r.endpoint AND f.location = r.location AND day >= resumed_from
GROUP BY ALL
"""

API_HISTORY_SCAN = f"""
WITH RECURSIVE
answers AS (
    SELECT max(page_id) AS page_id FROM {VALIDATED_PAGES} WHERE sound
    GROUP BY endpoint, lat, lon, start_dt),
fruitful AS (
    SELECT endpoint, lat, lon, start_dt, page_id, max(dt) + 1 AS next_dt
    FROM {PAGE_RECORDS} JOIN answers USING (page_id)
    GROUP BY ALL HAVING bool_or(dt BETWEEN start_dt AND {WEEK_END})),
reached AS (
    SELECT *, 1 AS page_number FROM fruitful WHERE start_dt = {WEEK_START}
    UNION ALL
    SELECT f.*, page_number + 1
    FROM reached r JOIN fruitful f
        ON (f.endpoint, f.lat, f.lon, f.start_dt) = (r.endpoint, r.lat, r.lon, r.next_dt))
SELECT endpoint, lat, lon, page_id, page_number, dt,
    if(endpoint = 'weather', {json_number_sql("$.main.temp")}, {json_number_sql("$.main.aqi")}) AS reading
FROM {PAGE_RECORDS} JOIN (SELECT page_id, page_number FROM reached) USING (page_id)
WHERE dt BETWEEN start_dt AND {WEEK_END}
QUALIFY row_number() OVER (PARTITION BY page_id, dt ORDER BY position DESC) = 1
"""

INGEST_OUTAGE_RECOVERY = f"""
WITH RECURSIVE
calls AS (
    SELECT endpoint, lat, lon, start_dt, arg_min(sound, page_id) AS at_once,
        max(page_id) FILTER (sound) AS page_id
    FROM {VALIDATED_PAGES} WHERE start_dt <= {WEEK_END} GROUP BY ALL),
yields AS (
    SELECT page_id, count(DISTINCT dt) FILTER (dt BETWEEN start_dt AND {WEEK_END}) AS records,
        max(dt) + 1 AS next_dt
    FROM {PAGE_RECORDS} GROUP BY ALL),
answers AS (
    SELECT *, if(run_number = 1, NOT at_once, page_id IS NULL) AS fails
    FROM (SELECT *, unnest([1, 2]) AS run_number FROM calls LEFT JOIN yields USING (page_id))),
reached AS (
    SELECT * FROM answers WHERE start_dt = {WEEK_START}
    UNION ALL
    SELECT a.* FROM reached r JOIN answers a
        ON (a.run_number, a.endpoint, a.lat, a.lon, a.start_dt)
            = (r.run_number, r.endpoint, r.lat, r.lon, r.next_dt)
    WHERE NOT r.fails AND r.records > 0),
series AS (
    SELECT *, unnest([1, 2]) AS run_number
    FROM (SELECT *, {_UNNEST_ENDPOINTS} FROM (SELECT DISTINCT {SLUG} AS location FROM locations))
    LEFT JOIN {places(f"({LOCATIONS_GEOCODE_REFRESH})")} USING (location)),
outcomes AS (
    SELECT run_number, endpoint, location, lat, max(start_dt) FILTER (fails) AS failed_dt,
        coalesce(sum(records) FILTER (NOT fails), 0)::BIGINT AS records
    FROM series LEFT JOIN reached USING (run_number, endpoint, lat, lon) GROUP BY ALL)
SELECT run_number, endpoint, location,
    CASE WHEN lat IS NULL THEN 'unresolved' WHEN failed_dt IS NULL THEN 'complete'
         ELSE 'failed' END AS status,
    failed_dt, records, bool_or(status != 'complete') OVER (PARTITION BY run_number) AS run_failed
FROM outcomes
"""

API_RESPONSE_AUDIT = f"""
SELECT endpoint, outcome, count(*) AS calls, count(DISTINCT (lat, lon)) AS places,
    sum(if(sound, len(records), 0))::BIGINT AS records,
    count(*) FILTER (NOT sound AND sound_later) AS recovered
FROM (
    SELECT *,
        CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status != 200 THEN 'http_error'
             WHEN NOT sound THEN 'bad_body' WHEN len(records) = 0 THEN 'empty'
             ELSE 'ok' END AS outcome,
        bool_or(sound) OVER (PARTITION BY endpoint, lat, lon, start_dt ORDER BY page_id DESC)
            AS sound_later
    FROM {VALIDATED_PAGES})
GROUP BY endpoint, outcome
"""

REQUEST_GRID = f"""
SELECT search_name, country_code, lat, lon, endpoint, url, {WEEK_START}::BIGINT AS start_dt,
    {WEEK_END}::BIGINT AS end_dt,
    coalesce(array_to_string([p.name || '=' || p.value FOR p IN extra_params], '&'), '')
        AS extra_params
FROM (SELECT *, {_UNNEST_ENDPOINTS} FROM locations WHERE lat + lon IS NOT NULL)
JOIN feed_endpoints USING (endpoint)
"""

RESUME_WINDOW = f"""
WITH bounded AS (
    SELECT *,
        if(start_date IS NULL,
           (SELECT min(last_day) + INTERVAL 1 DAY FROM ({LAST_SAVED_DATE})
            WHERE list_contains(destinations, destination)),
           {_parse_bound_sql("start_date")}) AS starts,
        if(end_date IS NULL, requested_at::DATE - INTERVAL 1 SECOND, {_parse_bound_sql("end_date")}) AS ends,
        (SELECT list(endpoint) FROM feed_endpoints) AS known
    FROM ingest_requests),
judged AS (
    SELECT *,
        CASE WHEN coalesce(len(destinations), 0) = 0 THEN 'no_destination'
             WHEN len([1 FOR e IN endpoints IF e IS NULL OR NOT list_contains(known, e)]) > 0
                 THEN 'bad_endpoint'
             WHEN ends IS NULL OR (starts IS NULL AND start_date IS NOT NULL) THEN 'bad_bound'
             WHEN starts IS NULL THEN 'no_history'
             WHEN starts < ends THEN 'ok'
             WHEN start_date IS NULL THEN 'up_to_date'
             ELSE 'bad_range' END AS status
    FROM bounded)
SELECT request_id, status, if(status = 'ok', starts::DATE::TIMESTAMP, NULL) AS window_start,
    if(status = 'ok', ends, NULL) AS window_end,
    coalesce(nullif(run_id, ''), strftime(requested_at, 'SkyLedger-%Y-%m-%dT%H:%M:%S.%f'))
        AS ingestion_id
FROM judged
"""

TIMESTAMP_NORMALIZE = f"""
SELECT request_id, bound, moment IS NOT NULL AS valid, epoch(moment)::BIGINT AS epoch_seconds,
    moment::VARCHAR AS full_text, moment::DATE::VARCHAR AS date_text,
    moment::DATE::TIMESTAMP AS day_start, moment::DATE + TIME '23:59:59' AS day_end,
    moment + INTERVAL 24 HOUR AS next_day
FROM (SELECT *, {_parse_bound_sql("given")} AS moment
      FROM (UNPIVOT ingest_requests ON start_date, end_date INTO NAME bound VALUE given))
"""

DAY_BATCHES = f"""
SELECT location, raw_day, count(*) AS records, count(DISTINCT hour_start) AS hours,
    count(*) FILTER (recorded_day != raw_day) AS other_utc_day, batch_path,
    count(*) FILTER (path != batch_path) AS moved
FROM (SELECT *, timezone('Europe/Madrid', to_timestamp(dt))::DATE AS raw_day,
          concat('raw/weather/', raw_day, '/', location, '.json') AS batch_path
      FROM {WEATHER})
GROUP BY ALL
"""

LOCATION_SLUG_COLLISIONS = f"""
SELECT *, countries > 1 OR places > 1 AS collides, regexp_full_match(slug, '[A-Za-z0-9_]*') AS plain
FROM (
    SELECT {SLUG} AS slug, count(*) AS entries, count(DISTINCT search_name) AS spellings,
        count(DISTINCT country_code) AS countries,
        count(DISTINCT (lat, lon)) FILTER (lat + lon IS NOT NULL) AS places
    FROM locations GROUP BY 1)
"""

BACKFILL_PLAN = f"""
WITH series AS (SELECT DISTINCT {SLUG} AS location, {_UNNEST_ENDPOINTS} FROM locations),
missing AS (
    SELECT endpoint, location,
        unnest(generate_series(DATE '2025-10-20', DATE '2025-12-03', INTERVAL 1 DAY))::DATE AS day
    FROM series
    EXCEPT SELECT endpoint, location, day FROM {_SAVED_FILES})
SELECT endpoint, location, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days
FROM (SELECT *, day - row_number() OVER (PARTITION BY endpoint, location ORDER BY day)::INT AS run
      FROM missing)
GROUP BY endpoint, location, run
"""

DESTINATION_RECONCILE = """
WITH files AS (SELECT * FROM lake_listing WHERE NOT is_directory AND ends_with(path, '.json'))
SELECT path,
    CASE WHEN l.destination IS NULL THEN 'only_cloud'
         WHEN c.destination IS NULL THEN 'only_local'
         WHEN c.size_bytes IS NULL OR l.size_bytes IS NULL THEN 'size_unknown'
         ELSE 'size_differs' END AS problem,
    c.size_bytes AS cloud_bytes, l.size_bytes AS local_bytes
FROM (SELECT * FROM files WHERE destination = 'cloud') c
FULL JOIN (SELECT * FROM files WHERE destination = 'local') l USING (path)
WHERE (c.size_bytes = l.size_bytes) IS NOT TRUE
"""
