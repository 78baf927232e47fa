-- Stops per age band, gender and race within each country, with their share of the country.
WITH banded AS (
  SELECT country_name,
         CASE
           WHEN driver_age BETWEEN 16 AND 25 THEN '16-25'
           WHEN driver_age BETWEEN 26 AND 35 THEN '26-35'
           WHEN driver_age BETWEEN 36 AND 45 THEN '36-45'
           WHEN driver_age BETWEEN 46 AND 55 THEN '46-55'
           WHEN driver_age BETWEEN 56 AND 65 THEN '56-65'
           ELSE '66+' END AS age_group,
         driver_gender, driver_race
  FROM stop_ledger
  WHERE country_name IS NOT NULL AND driver_age IS NOT NULL
    AND driver_gender IS NOT NULL AND driver_race IS NOT NULL
), counted AS (
  SELECT country_name, age_group, driver_gender, driver_race, count(*) AS n FROM banded GROUP BY ALL
), shared AS (
  SELECT *, sum(n) OVER (PARTITION BY country_name) AS d FROM counted
)
SELECT country_name, age_group, driver_gender, driver_race, n::BIGINT AS total_stops,
       ((20000 * n + d) // (2 * d)) / 100.0 AS percentage_of_country
FROM shared
ORDER BY country_name, age_group, total_stops DESC, driver_gender, driver_race
