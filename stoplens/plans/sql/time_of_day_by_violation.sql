-- Parts of the day within each violation.
WITH parts AS (
  SELECT violation,
         CASE
           WHEN TRY_CAST(substr(stop_time, 1, 2) AS INTEGER) BETWEEN 5 AND 11 THEN 'Morning (05:00-11:59)'
           WHEN TRY_CAST(substr(stop_time, 1, 2) AS INTEGER) BETWEEN 12 AND 16 THEN 'Afternoon (12:00-16:59)'
           WHEN TRY_CAST(substr(stop_time, 1, 2) AS INTEGER) BETWEEN 17 AND 20 THEN 'Evening (17:00-20:59)'
           ELSE 'Night (21:00-04:59)' END AS time_of_day
  FROM stop_ledger WHERE violation IS NOT NULL AND stop_time IS NOT NULL
), counted AS (
  SELECT violation, time_of_day, count(*) AS n FROM parts GROUP BY ALL
), shared AS (
  SELECT *, sum(n) OVER (PARTITION BY violation) AS d FROM counted
)
SELECT violation, time_of_day, n::BIGINT AS total_stops,
       ((20000 * n + d) // (2 * d)) / 100.0 AS percentage_within_violation
FROM shared ORDER BY violation, total_stops DESC, time_of_day
