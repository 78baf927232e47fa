-- Each gender's share of its country's stops (rows with a gender); a NULL country is one country.
WITH counted AS (
  SELECT country_name, driver_gender, count(*) AS n
  FROM stop_ledger
  WHERE driver_gender IS NOT NULL
  GROUP BY country_name, driver_gender
), totals AS (
  SELECT *, sum(n) OVER (PARTITION BY country_name) AS d FROM counted
)
SELECT country_name, driver_gender, n::BIGINT AS total_stops,
       ((20000 * n + d) // (2 * d)) / 100.0 AS percentage
FROM totals
ORDER BY country_name ASC NULLS FIRST, total_stops DESC, driver_gender
