-- Stops, arrests and exact half-up arrest rate per age band.
WITH banded AS (
  SELECT CASE
           WHEN driver_age BETWEEN 16 AND 25 THEN '16-25'
           WHEN driver_age BETWEEN 26 AND 35 THEN '26-35'
           WHEN driver_age BETWEEN 36 AND 45 THEN '36-45'
           WHEN driver_age BETWEEN 46 AND 55 THEN '46-55'
           WHEN driver_age BETWEEN 56 AND 65 THEN '56-65'
           ELSE '66+' END AS age_group,
         lower(stop_outcome) = 'arrest' AS arrested
  FROM stop_ledger
  WHERE driver_age IS NOT NULL
), counted AS (
  SELECT age_group, count(*) AS n, count(*) FILTER (WHERE arrested) AS a FROM banded GROUP BY age_group
)
SELECT age_group, n::BIGINT AS total_stops, a::BIGINT AS total_arrests,
       ((20000 * a + n) // (2 * n)) / 100.0 AS arrest_rate_percentage
FROM counted
ORDER BY arrest_rate_percentage DESC, age_group
