-- Ten most common violations of drivers under 25, with their share of all such stops (before the cut).
WITH counted AS (
  SELECT violation, count(*) AS n FROM stop_ledger
  WHERE driver_age < 25 AND violation IS NOT NULL GROUP BY violation
), shared AS (
  SELECT violation, n, sum(n) OVER () AS d FROM counted
)
SELECT violation, n::BIGINT AS total_stops,
       ((20000 * n + d) // (2 * d)) / 100.0 AS percentage_of_young_driver_stops
FROM shared
ORDER BY total_stops DESC, violation
LIMIT 10
