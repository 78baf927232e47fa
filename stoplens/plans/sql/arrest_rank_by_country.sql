-- Countries with their arrest rate and competition rank of the unrounded ratio.
WITH counted AS (
  SELECT country_name, count(*) AS n, count(*) FILTER (WHERE lower(stop_outcome) = 'arrest') AS a
  FROM stop_ledger WHERE country_name IS NOT NULL GROUP BY country_name
)
SELECT country_name, n::BIGINT AS total_stops, a::BIGINT AS total_arrests,
       ((20000 * a + n) // (2 * n)) / 100.0 AS arrest_rate_percentage,
       rank() OVER (ORDER BY a::DOUBLE / n DESC)::BIGINT AS arrest_rate_rank
FROM counted ORDER BY arrest_rate_rank, country_name
