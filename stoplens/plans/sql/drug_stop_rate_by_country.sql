-- Ten countries with the highest rounded share of drug-related stops; ties to the smaller name.
WITH counted AS (
  SELECT country_name, count(*) AS n, count(*) FILTER (WHERE drugs_related_stop) AS g
  FROM stop_ledger WHERE country_name IS NOT NULL GROUP BY country_name
)
SELECT country_name, n::BIGINT AS total_stops, g::BIGINT AS drug_stops,
       ((20000 * g + n) // (2 * n)) / 100.0 AS drug_stop_rate_percentage
FROM counted
ORDER BY drug_stop_rate_percentage DESC, country_name
LIMIT 10
