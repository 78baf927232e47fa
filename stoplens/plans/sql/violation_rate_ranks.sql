-- Violations with rates and competition ranks of the unrounded search and arrest ratios.
WITH counted AS (
  SELECT violation, count(*) AS n,
         count(*) FILTER (WHERE search_conducted) AS s,
         count(*) FILTER (WHERE lower(stop_outcome) = 'arrest') AS a
  FROM stop_ledger WHERE violation IS NOT NULL GROUP BY violation
)
SELECT violation, n::BIGINT AS total_stops, s::BIGINT AS total_searches,
       ((20000 * s + n) // (2 * n)) / 100.0 AS search_rate_percentage,
       a::BIGINT AS total_arrests,
       ((20000 * a + n) // (2 * n)) / 100.0 AS arrest_rate_percentage,
       rank() OVER (ORDER BY s::DOUBLE / n DESC)::BIGINT AS search_rate_rank,
       rank() OVER (ORDER BY a::DOUBLE / n DESC)::BIGINT AS arrest_rate_rank
FROM counted
ORDER BY search_rate_percentage DESC, arrest_rate_percentage DESC, violation
