-- Stops per country and month with the country's running total over the months.
WITH counted AS (
  SELECT country_name, CAST(year(stop_date) AS INTEGER) AS stop_year,
         CAST(month(stop_date) AS INTEGER) AS stop_month, count(*) AS n
  FROM stop_ledger WHERE country_name IS NOT NULL AND stop_date IS NOT NULL
  GROUP BY ALL
)
SELECT country_name, stop_year, stop_month, n::BIGINT AS total_stops,
       sum(n) OVER (PARTITION BY country_name ORDER BY stop_year, stop_month)::BIGINT AS cumulative_stops
FROM counted ORDER BY country_name, stop_year, stop_month
