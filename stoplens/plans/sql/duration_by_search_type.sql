-- Duration label mix within each search type, among searched stops with both present.
WITH counted AS (
  SELECT search_type, stop_duration, count(*) AS n
  FROM stop_ledger
  WHERE search_conducted AND search_type IS NOT NULL AND stop_duration IS NOT NULL
  GROUP BY search_type, stop_duration
), shared AS (
  SELECT *, sum(n) OVER (PARTITION BY search_type) AS d FROM counted
)
SELECT search_type, stop_duration, n::BIGINT AS total_stops,
       ((20000 * n + d) // (2 * d)) / 100.0 AS percentage_within_type
FROM shared ORDER BY search_type, total_stops DESC, stop_duration
