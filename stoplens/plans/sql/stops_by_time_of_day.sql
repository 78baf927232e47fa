-- Stops per part of the day, from the hour in the clock text.
WITH hours AS (
  SELECT TRY_CAST(substr(stop_time, 1, 2) AS INTEGER) AS h FROM stop_ledger WHERE stop_time IS NOT NULL
), parts AS (
  SELECT CASE
           WHEN h BETWEEN 5 AND 11 THEN 'Morning (05:00-11:59)'
           WHEN h BETWEEN 12 AND 16 THEN 'Afternoon (12:00-16:59)'
           WHEN h BETWEEN 17 AND 20 THEN 'Evening (17:00-20:59)'
           ELSE 'Night (21:00-04:59)' END AS time_of_day
  FROM hours
)
SELECT time_of_day, count(*)::BIGINT AS total_stops FROM parts GROUP BY time_of_day
ORDER BY total_stops DESC, time_of_day
