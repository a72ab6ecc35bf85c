-- The site observations per monthly cycle of their entry.
SELECT site, cycle_start, count(*) AS observations, count(*) FILTER (obs_datetime < cycle_start) AS entered_late,
       count(*) FILTER (location_id IS NULL) AS without_location
FROM (SELECT *, date_trunc('month', date_created - INTERVAL 2 HOURS)::TIMESTAMP + INTERVAL 2 HOURS AS cycle_start FROM site_obs)
WHERE date_created IS NOT NULL
GROUP BY site, cycle_start
