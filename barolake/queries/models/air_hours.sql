-- Each location's worst air-quality index per UTC hour; an index of 4 or more is poor air.
WITH file_hours AS (
    SELECT path, floor(dt / 3600) AS hour, max(main.aqi) AS worst_index
    FROM pollution_records
    GROUP BY ALL
)

SELECT
    regexp_replace(substring_index(path, '/', -1), r'\.json\z', '') AS location,
    timestampadd(HOUR, hour, TIMESTAMP_NTZ '1970-01-01 00:00:00') AS hour_start,
    max(worst_index) AS worst_index,
    coalesce(max(worst_index) >= 4, false) AS poor
FROM file_hours
GROUP BY ALL
