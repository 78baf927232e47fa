-- Stops, arrests and arrest rate per ISO day of week of dated stops.
WITH counted AS (
  SELECT CAST(isodow(stop_date) AS INTEGER) AS day_of_week, dayname(stop_date) AS day_name,
         count(*) AS n, count(*) FILTER (WHERE lower(stop_outcome) = 'arrest') AS a
  FROM stop_ledger WHERE stop_date IS NOT NULL
  GROUP BY ALL
)
SELECT day_of_week, day_name, n::BIGINT AS total_stops, a::BIGINT AS total_arrests,
       ((20000 * a + n) // (2 * n)) / 100.0 AS arrest_rate_percentage
FROM counted ORDER BY day_of_week
