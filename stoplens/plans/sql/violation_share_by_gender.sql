-- Violation mix within each driver gender.
WITH counted AS (
  SELECT driver_gender, violation, count(*) AS n
  FROM stop_ledger WHERE driver_gender IS NOT NULL AND violation IS NOT NULL
  GROUP BY ALL
), shared AS (
  SELECT *, sum(n) OVER (PARTITION BY driver_gender) AS d FROM counted
)
SELECT driver_gender, violation, n::BIGINT AS total_stops,
       ((20000 * n + d) // (2 * d)) / 100.0 AS percentage_within_gender
FROM shared ORDER BY driver_gender, total_stops DESC, violation
