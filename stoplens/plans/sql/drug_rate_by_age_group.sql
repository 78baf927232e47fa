-- Share of drug-related stops per age band.
WITH banded AS (
  SELECT CASE
           WHEN driver_age BETWEEN 16 AND 25 THEN '16-25'
           WHEN driver_age BETWEEN 26 AND 35 THEN '26-35'
           WHEN driver_age BETWEEN 36 AND 45 THEN '36-45'
           WHEN driver_age BETWEEN 46 AND 55 THEN '46-55'
           WHEN driver_age BETWEEN 56 AND 65 THEN '56-65'
           ELSE '66+' END AS age_group,
         drugs_related_stop
  FROM stop_ledger WHERE driver_age IS NOT NULL
), counted AS (
  SELECT age_group, count(*) AS n, count(*) FILTER (WHERE drugs_related_stop) AS g FROM banded GROUP BY age_group
)
SELECT age_group, n::BIGINT AS total_stops, g::BIGINT AS drug_stops,
       ((20000 * g + n) // (2 * n)) / 100.0 AS drug_stop_rate_percentage
FROM counted ORDER BY drug_stop_rate_percentage DESC, age_group
