-- Five violations with more than ten stops and the highest rounded arrest rate; ties to the smaller name.
WITH counted AS (
  SELECT violation, count(*) AS n, count(*) FILTER (WHERE lower(stop_outcome) = 'arrest') AS a
  FROM stop_ledger WHERE violation IS NOT NULL GROUP BY violation HAVING count(*) > 10
)
SELECT violation, n::BIGINT AS total_stops, a::BIGINT AS total_arrests,
       ((20000 * a + n) // (2 * n)) / 100.0 AS arrest_rate_percentage
FROM counted
ORDER BY arrest_rate_percentage DESC, violation
LIMIT 5
