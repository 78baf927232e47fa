-- Share of drug-related stops per violation.
WITH counted AS (
  SELECT violation, count(*) AS n, count(*) FILTER (WHERE drugs_related_stop) AS g
  FROM stop_ledger WHERE violation IS NOT NULL GROUP BY violation
)
SELECT violation, n::BIGINT AS total_stops, g::BIGINT AS drug_stops,
       ((20000 * g + n) // (2 * n)) / 100.0 AS drug_stop_rate_percentage
FROM counted ORDER BY drug_stop_rate_percentage DESC, violation
