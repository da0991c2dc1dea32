"""What :mod:`barolake.queries.staging` returns, in DuckDB SQL.

DuckDB respells numbers such as ``1.50``, so these statements hold for plainly spelled ones.
"""

from barolake.queries.shared_sql import (
    VALIDATED_FILES,
    FILE_RECORDS,
    LOCATION,
    converted,
)
from barolake.schemas import POLLUTANTS

_IS_LEAF = "json_type(node) NOT IN ('OBJECT', 'ARRAY')"


def _json_nodes_cte(records: str) -> str:
    """Build CTEs that map every JSON value to its leaf path and flattened table, row and column."""
    return f"""
WITH RECURSIVE nodes AS (
    SELECT feed, folder, path, dt, record AS node, '' AS leaf_path, feed AS table_name,
        NULL::VARCHAR AS parent_id, NULL::INT AS position, []::VARCHAR[] AS keys, true AS placed
    FROM {records}
    UNION ALL
    SELECT feed, folder, n.path, dt, coalesce(child.value, 'null'::JSON),
        leaf_path || if(is_array, '[]', '__' || child.key),
        if(is_array, array_to_string([table_name] || keys, '__'), table_name),
        if(is_array, coalesce(parent_id || '-' || position, n.path || '-' || dt), parent_id),
        if(is_array, try_cast(child.key AS INT), position),
        if(is_array, [], keys || [child.key]),
        placed AND NOT (is_array AND len(keys) = 0)
    FROM (SELECT *, json_type(node) = 'ARRAY' AS is_array FROM nodes WHERE NOT {_IS_LEAF}) n,
        LATERAL json_each(node) child),
cells AS (
    SELECT *, if(len(keys) = 0, 'value', array_to_string(keys, '__')) AS column_name,
        node ->> '$' AS value
    FROM nodes WHERE placed AND {_IS_LEAF} AND json_type(node) != 'NULL')
"""


_JSON_NODES_CTE = _json_nodes_cte(FILE_RECORDS)

_SAVED_RECORDS = """(
    SELECT 'weather' AS feed, path, dt, json_merge_patch(to_json(r), '{"path": null}') AS record
    FROM weather_records r
    UNION ALL
    SELECT 'air_pollution', path, dt, json_merge_patch(to_json(r), '{"path": null}')
    FROM pollution_records r
)"""

# Records from both feeds after each valid file has overwritten its batch.
UPDATED_RECORDS = f"""(
    SELECT feed, split_part(path, '/', 3) AS folder, path, dt, record FROM {_SAVED_RECORDS}
    ANTI JOIN (SELECT path FROM {VALIDATED_FILES} WHERE status = 'sound') USING (path)
    UNION ALL
    SELECT feed, folder, path, dt, record FROM {FILE_RECORDS}
    WHERE feed IN ('weather', 'air_pollution')
)"""


def _texts(*column_names: str, under: str = "") -> str:
    json_paths = {f'"{name}"': under + name.replace("__", ".") for name in column_names}
    return ", ".join(
        f"record ->> '$.{path}' AS {name}" for name, path in json_paths.items()
    )


RAW_FILE_VALIDATION = f"""
SELECT path, status, if(status = 'sound', count(dt), NULL) AS records,
    if(status = 'sound', count(DISTINCT dt), NULL) AS distinct_times
FROM {VALIDATED_FILES} LEFT JOIN {FILE_RECORDS} USING (path)
GROUP BY path, status
"""

RAW_JSON_SCAN = f"""
SELECT path, {LOCATION} AS location, dt, {_texts("aqi", under="main.")},
    {_texts("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3", under="components.")},
    {_texts("source", "ingestion_id", "ingested_at")}
FROM {FILE_RECORDS} WHERE feed = 'air_pollution'
"""

LEAF_PATH_DISCOVERY = f"""{_JSON_NODES_CTE}
SELECT feed, leaf_path[3:] AS leaf_path,
    count(*) FILTER (json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
    count(*) FILTER (json_type(node) = 'VARCHAR') AS strings,
    count(*) FILTER (json_type(node) = 'BOOLEAN') AS booleans,
    count(*) FILTER (json_type(node) = 'NULL') AS nulls,
    count(DISTINCT path) AS files, min(folder) AS first_folder, max(folder) AS last_folder
FROM nodes WHERE {_IS_LEAF}
GROUP BY 1, 2
"""

STAGE_BRONZE = f"""{_JSON_NODES_CTE},
staged AS (SELECT * FROM nodes WHERE placed AND len(keys) = 0),
filled AS (
    SELECT feed, table_name, column_name, value FROM cells
    UNION ALL
    SELECT feed, table_name,
        unnest([if(parent_id IS NULL, 'path', 'parent_id'), 'staged_id', 'staged_at']),
        unnest([coalesce(parent_id, path), 'stage-1', '2025-12-08T03:00:00'])
    FROM staged)
SELECT table_name, column_name, table_rows, count(*) AS filled,
    count(DISTINCT value) AS distinct_values
FROM filled
JOIN (SELECT table_name, count(*) AS table_rows FROM staged GROUP BY 1) USING (table_name)
WHERE feed IN ('weather', 'air_pollution')
GROUP BY ALL
"""

STAGE_INCREMENTAL = rf"""{_json_nodes_cte(UPDATED_RECORDS)},
staged AS (SELECT * FROM nodes WHERE placed AND len(keys) = 0),
filled AS (
    SELECT feed, table_name, folder, column_name, value FROM cells
    UNION ALL
    SELECT feed, table_name, folder,
        unnest([if(parent_id IS NULL, 'path', 'parent_id'), 'staged_id', 'staged_at']), 'text'
    FROM staged),
runs AS (
    SELECT split_part(path, '/', 2) AS feed, split_part(path, '/', 3) AS folder,
        max(if(modified_at < '2025-12-06', 'stage-2', 'stage-3')) AS run
    FROM {VALIDATED_FILES} JOIN raw_files USING (path) WHERE status = 'sound' GROUP BY ALL)
SELECT table_name, folder, column_name, folder_rows, count(*) AS filled,
    sum(try_cast(if(regexp_full_match(value, '[-+.0-9eE ]+'), value, NULL) AS DOUBLE)) AS total,
    coalesce(run, 'stage-1') AS staged_id
FROM filled LEFT JOIN runs USING (feed, folder)
JOIN (SELECT table_name, folder, count(*) AS folder_rows FROM staged GROUP BY ALL)
    USING (table_name, folder)
GROUP BY ALL
"""

RAW_ARRAY_EXPORT = rf"""
SELECT path, count(*) OVER (PARTITION BY path) AS file_records, dt,
    {_texts("ingestion_id", "ingested_at")},
    (record ->> if(feed = 'weather', '$.main.temp', '$.components.pm2_5'))::DOUBLE AS reading,
    (SELECT count(*) FROM json_tree(record) WHERE type NOT IN ('OBJECT', 'ARRAY', 'NULL'))::INT
        AS leaves
FROM {_SAVED_RECORDS} WHERE regexp_full_match(path, 'raw/' || feed || '/[^/]+/[^/]+\.json')
"""

FLATTEN_STRUCTS = f"""{_JSON_NODES_CTE}
SELECT path, dt, column_name, value FROM cells WHERE feed = 'station_reports' AND parent_id IS NULL
"""

ARRAY_CHILD_TABLES = f"""{_JSON_NODES_CTE}
SELECT table_name, parent_id, position, column_name, value
FROM cells WHERE feed = 'station_reports' AND parent_id IS NOT NULL
"""

UNION_BY_NAME = f"""
SELECT 'delivered' AS origin, path, {_texts("dt", "main__humidity", "main__pressure", "wind__deg")},
    {_texts("rain__3h", "snow__1h", "visibility", "estimated")}
FROM {FILE_RECORDS} WHERE feed = 'weather'
UNION ALL
SELECT 'saved', path, dt::VARCHAR, main.humidity::VARCHAR, main.pressure::VARCHAR,
    wind.deg::VARCHAR, NULL, NULL, NULL, NULL
FROM weather_records
"""

_TYPED_COLUMNS = {
    ("weather", "INT"): [
        "clouds__all",
        "main__humidity",
        "main__pressure",
        "wind__deg",
    ],
    ("weather", "FLOAT"): [
        *("main__temp", "main__feels_like", "main__temp_min", "main__temp_max"),
        *("wind__speed", "wind__gust", "rain__1h"),
    ],
    ("air_pollution", "INT"): ["main__aqi"],
    ("air_pollution", "FLOAT"): [f"components__{name}" for name in POLLUTANTS],
}

_CAST_ATTEMPTS = " UNION ALL ".join(
    f"""SELECT feed, column_name, given, {converted("given", target_type)}::DOUBLE AS value
        FROM (SELECT *, record ->> ('$.' || replace(column_name, '__', '.')) AS given
              FROM (SELECT *, unnest({column_names}) AS column_name FROM records WHERE feed = '{feed}'))"""
    for (feed, target_type), column_names in _TYPED_COLUMNS.items()
)

TYPED_CAST_VALIDATION = f"""
WITH records AS {FILE_RECORDS}
SELECT feed, column_name, count(*) FILTER (given IS NULL) AS missing, count(value) AS converted,
    count(given) FILTER (value IS NULL) AS failed, sum(value) AS total
FROM ({_CAST_ATTEMPTS})
GROUP BY ALL
"""

# The output file count is omitted because it depends on Spark's partitioning.
COMPACTED_FOLDERS = f"""
SELECT feed, folder, count(DISTINCT path) AS source_files, count(*) AS records,
    min(dt) AS first_dt, max(dt) AS last_dt
FROM {FILE_RECORDS}
GROUP BY ALL
"""

RAW_RELOAD_REPLACE = f"""
WITH stored AS (
    SELECT path, count(*) AS records, min(dt) AS first_dt, max(dt) AS last_dt
    FROM weather_records GROUP BY path),
delivered AS (
    SELECT path, count(dt) AS records, min(dt) AS first_dt, max(dt) AS last_dt
    FROM {VALIDATED_FILES} LEFT JOIN {FILE_RECORDS} USING (path)
    WHERE status = 'sound' AND starts_with(path, 'raw/weather/') GROUP BY path)
SELECT path, if(s.records IS NULL, 'added', 'replaced') AS action,
    coalesce(s.records, 0) AS records_before, d.records AS records_after, d.first_dt, d.last_dt
FROM delivered d LEFT JOIN stored s USING (path)
UNION ALL
SELECT path, 'kept', records, records, first_dt, last_dt
FROM stored ANTI JOIN delivered USING (path)
"""
