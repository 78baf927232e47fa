-- The default named report: stops and arrests per country and year with running totals.
WITH counted AS (
  SELECT country_name, CAST(year(stop_date) AS INTEGER) AS stop_year, count(*) AS n,
         count(*) FILTER (WHERE lower(stop_outcome) = 'arrest') AS a
  FROM stop_ledger
  WHERE country_name IS NOT NULL AND stop_date IS NOT NULL
  GROUP BY country_name, year(stop_date)
)
SELECT country_name, stop_year, n::BIGINT AS total_stops, a::BIGINT AS total_arrests,
       ((20000 * a + n) // (2 * n)) / 100.0 AS arrest_rate_percentage,
       sum(n) OVER (PARTITION BY country_name ORDER BY stop_year)::BIGINT AS cumulative_stops,
       sum(a) OVER (PARTITION BY country_name ORDER BY stop_year)::BIGINT AS cumulative_arrests
FROM counted
ORDER BY country_name, stop_year
