-- Stops, arrests and arrest rate per driver gender.
WITH counted AS (
  SELECT driver_gender, count(*) AS n, count(*) FILTER (WHERE lower(stop_outcome) = 'arrest') AS a
  FROM stop_ledger WHERE driver_gender IS NOT NULL GROUP BY driver_gender
)
SELECT driver_gender, n::BIGINT AS total_stops, a::BIGINT AS total_arrests,
       ((20000 * a + n) // (2 * n)) / 100.0 AS arrest_rate_percentage
FROM counted ORDER BY arrest_rate_percentage DESC, driver_gender
