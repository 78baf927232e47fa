-- Stops, searches and search rate per race and gender pair.
WITH counted AS (
  SELECT driver_race, driver_gender, count(*) AS n, count(*) FILTER (WHERE search_conducted) AS s
  FROM stop_ledger
  WHERE driver_race IS NOT NULL AND driver_gender IS NOT NULL
  GROUP BY driver_race, driver_gender
)
SELECT driver_race, driver_gender, n::BIGINT AS total_stops, s::BIGINT AS total_searches,
       ((20000 * s + n) // (2 * n)) / 100.0 AS search_rate_percentage
FROM counted
ORDER BY search_rate_percentage DESC, driver_race, driver_gender
