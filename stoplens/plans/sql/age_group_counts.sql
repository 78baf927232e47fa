-- Stops per age band.
SELECT CASE
         WHEN driver_age BETWEEN 16 AND 25 THEN '16-25'
         WHEN driver_age BETWEEN 26 AND 35 THEN '26-35'
         WHEN driver_age BETWEEN 36 AND 45 THEN '36-45'
         WHEN driver_age BETWEEN 46 AND 55 THEN '46-55'
         WHEN driver_age BETWEEN 56 AND 65 THEN '56-65'
         ELSE '66+' END AS age_group,
       count(*)::BIGINT AS total_stops
FROM stop_ledger WHERE driver_age IS NOT NULL
GROUP BY ALL ORDER BY age_group
