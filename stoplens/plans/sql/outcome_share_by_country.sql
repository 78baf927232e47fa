-- Mix of outcomes (compared exactly) within each country.
WITH counted AS (
  SELECT country_name, stop_outcome, count(*) AS n
  FROM stop_ledger WHERE country_name IS NOT NULL AND stop_outcome IS NOT NULL
  GROUP BY ALL
), shared AS (
  SELECT *, sum(n) OVER (PARTITION BY country_name) AS d FROM counted
)
SELECT country_name, stop_outcome, n::BIGINT AS total_stops,
       ((20000 * n + d) // (2 * d)) / 100.0 AS percentage_of_country
FROM shared ORDER BY country_name, total_stops DESC, stop_outcome
