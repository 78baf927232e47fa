-- Stops, arrests and arrest rate per hour of the clock time.
WITH counted AS (
  SELECT TRY_CAST(substr(stop_time, 1, 2) AS INTEGER) AS stop_hour, count(*) AS n,
         count(*) FILTER (WHERE lower(stop_outcome) = 'arrest') AS a
  FROM stop_ledger WHERE stop_time IS NOT NULL GROUP BY ALL
)
SELECT stop_hour, n::BIGINT AS total_stops, a::BIGINT AS total_arrests,
       ((20000 * a + n) // (2 * n)) / 100.0 AS arrest_rate_percentage
FROM counted ORDER BY stop_hour NULLS FIRST
