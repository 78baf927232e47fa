-- Stops per violation and year, with the stops of the same violation in the previous calendar year.
WITH counted AS (
  SELECT violation, CAST(year(stop_date) AS INTEGER) AS stop_year, count(*) AS n
  FROM stop_ledger WHERE violation IS NOT NULL AND stop_date IS NOT NULL
  GROUP BY violation, year(stop_date)
)
SELECT c.violation, c.stop_year, c.n::BIGINT AS total_stops, p.n::BIGINT AS previous_year_stops,
       (c.n - p.n)::BIGINT AS change
FROM counted c LEFT JOIN counted p ON p.violation = c.violation AND p.stop_year = c.stop_year - 1
ORDER BY c.violation, c.stop_year
