-- Arrest rate per country and violation pair.
WITH counted AS (
  SELECT country_name, violation, count(*) AS n,
         count(*) FILTER (WHERE lower(stop_outcome) = 'arrest') AS a
  FROM stop_ledger
  WHERE country_name IS NOT NULL AND violation IS NOT NULL
  GROUP BY country_name, violation
)
SELECT country_name, violation, n::BIGINT AS total_stops, a::BIGINT AS total_arrests,
       ((20000 * a + n) // (2 * n)) / 100.0 AS arrest_rate_percentage
FROM counted
ORDER BY arrest_rate_percentage DESC, total_stops DESC, country_name, violation
