-- Each location's measured hours and hours of poor air per UTC day.
SELECT
    location,
    CAST(hour_start AS date) AS day,
    count(*) AS hours,
    count_if(poor) AS poor_hours
FROM air_hours
GROUP BY ALL
