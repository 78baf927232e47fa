-- Stops, arrests and arrest rate per driver race.
WITH counted AS (
  SELECT driver_race, count(*) AS n, count(*) FILTER (WHERE lower(stop_outcome) = 'arrest') AS a
  FROM stop_ledger WHERE driver_race IS NOT NULL GROUP BY driver_race
)
SELECT driver_race, n::BIGINT AS total_stops, a::BIGINT AS total_arrests,
       ((20000 * a + n) // (2 * n)) / 100.0 AS arrest_rate_percentage
FROM counted ORDER BY arrest_rate_percentage DESC, driver_race
