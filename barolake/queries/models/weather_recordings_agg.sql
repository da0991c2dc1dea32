-- The number of staged weather records.
SELECT count(*) AS recording_count
FROM weather
