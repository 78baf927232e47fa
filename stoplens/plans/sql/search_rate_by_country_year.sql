-- Search rate per country and calendar year.
WITH counted AS (
  SELECT country_name, CAST(year(stop_date) AS INTEGER) AS stop_year, count(*) AS n,
         count(*) FILTER (WHERE search_conducted) AS s
  FROM stop_ledger WHERE country_name IS NOT NULL AND stop_date IS NOT NULL
  GROUP BY country_name, year(stop_date)
)
SELECT country_name, stop_year, n::BIGINT AS total_stops, s::BIGINT AS total_searches,
       ((20000 * s + n) // (2 * n)) / 100.0 AS search_rate_percentage
FROM counted ORDER BY country_name, stop_year
