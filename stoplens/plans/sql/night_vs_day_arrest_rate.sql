-- Arrest rate of night stops (hours 21-23 and 0-4) against day stops.
WITH periods AS (
  SELECT CASE WHEN TRY_CAST(substr(stop_time, 1, 2) AS INTEGER) BETWEEN 21 AND 23
                OR TRY_CAST(substr(stop_time, 1, 2) AS INTEGER) BETWEEN 0 AND 4
              THEN 'Night (21:00-04:59)' ELSE 'Day (05:00-20:59)' END AS time_period,
         lower(stop_outcome) = 'arrest' AS arrested
  FROM stop_ledger
  WHERE stop_time IS NOT NULL
), counted AS (
  SELECT time_period, count(*) AS n, count(*) FILTER (WHERE arrested) AS a FROM periods GROUP BY time_period
)
SELECT time_period, n::BIGINT AS total_stops, a::BIGINT AS total_arrests,
       ((20000 * a + n) // (2 * n)) / 100.0 AS arrest_rate_percentage
FROM counted
ORDER BY arrest_rate_percentage DESC, time_period
