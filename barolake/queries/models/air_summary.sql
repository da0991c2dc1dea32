-- Each location's totals, and the earliest of its days with the most hours of poor air.
SELECT
    location,
    count(*) AS days,
    sum(hours) AS hours,
    sum(poor_hours) AS poor_hours,
    min_by(day, struct(-poor_hours, day)) AS worst_day
FROM air_days
GROUP BY location
