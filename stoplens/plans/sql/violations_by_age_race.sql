-- Violation mix within each age band and race.
WITH banded AS (
  SELECT CASE
           WHEN driver_age BETWEEN 16 AND 25 THEN '16-25'
           WHEN driver_age BETWEEN 26 AND 35 THEN '26-35'
           WHEN driver_age BETWEEN 36 AND 45 THEN '36-45'
           WHEN driver_age BETWEEN 46 AND 55 THEN '46-55'
           WHEN driver_age BETWEEN 56 AND 65 THEN '56-65'
           ELSE '66+' END AS age_group,
         driver_race, violation
  FROM stop_ledger
  WHERE driver_age IS NOT NULL AND driver_race IS NOT NULL AND violation IS NOT NULL
), counted AS (
  SELECT age_group, driver_race, violation, count(*) AS n FROM banded GROUP BY ALL
), shared AS (
  SELECT *, sum(n) OVER (PARTITION BY age_group, driver_race) AS d FROM counted
)
SELECT age_group, driver_race, violation, n::BIGINT AS total_stops,
       ((20000 * n + d) // (2 * d)) / 100.0 AS percentage_within_group
FROM shared
ORDER BY age_group, driver_race, total_stops DESC, violation
