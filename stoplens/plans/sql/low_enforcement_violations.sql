-- Violations whose rounded search and arrest rates are both below 5 percent.
WITH counted AS (
  SELECT violation, count(*) AS n,
         count(*) FILTER (WHERE search_conducted) AS s,
         count(*) FILTER (WHERE lower(stop_outcome) = 'arrest') AS a
  FROM stop_ledger WHERE violation IS NOT NULL GROUP BY violation
), rated AS (
  SELECT violation, n::BIGINT AS total_stops, s::BIGINT AS total_searches,
         ((20000 * s + n) // (2 * n)) / 100.0 AS search_rate_percentage,
         a::BIGINT AS total_arrests,
         ((20000 * a + n) // (2 * n)) / 100.0 AS arrest_rate_percentage
  FROM counted
)
SELECT * FROM rated
WHERE search_rate_percentage < 5 AND arrest_rate_percentage < 5
ORDER BY total_stops DESC, violation
