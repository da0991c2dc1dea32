-- What the report, the current observations, the deliveries and the forecasts hold per location.
WITH stored (source, location, temp, aqi, forecast_day) AS (
    SELECT 'report', location, NULL, NULL, NULL FROM daily_general_report
    UNION ALL
    SELECT 'observation', location, temp, NULL, NULL FROM observations
    UNION ALL
    SELECT 'delivery', regexp_replace(substring_index(path, '/', -1), r'\.json\z', ''),
        NULL, aqi, NULL
    FROM deliveries
    UNION ALL
    SELECT 'forecast', location, NULL, NULL, forecast_day FROM rain_forecasts
)
SELECT
    location,
    count_if(source = 'report') AS report_days,
    count_if(source = 'observation') AS observations,
    count_if(source = 'delivery') AS deliveries,
    count_if(source = 'forecast') AS forecasts,
    avg(temp) AS mean_temp,
    avg(aqi) AS mean_index,
    max(forecast_day) AS forecast_day
FROM stored
GROUP BY location
