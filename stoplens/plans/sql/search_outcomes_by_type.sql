-- Arrests and drug finds per search type among searched stops.
WITH counted AS (
  SELECT search_type, count(*) AS n,
         count(*) FILTER (WHERE lower(stop_outcome) = 'arrest') AS a,
         count(*) FILTER (WHERE drugs_related_stop) AS g
  FROM stop_ledger WHERE search_conducted AND search_type IS NOT NULL GROUP BY search_type
)
SELECT search_type, n::BIGINT AS total_stops, a::BIGINT AS total_arrests,
       ((20000 * a + n) // (2 * n)) / 100.0 AS arrest_rate_percentage,
       g::BIGINT AS drug_stops,
       ((20000 * g + n) // (2 * n)) / 100.0 AS drug_stop_rate_percentage
FROM counted ORDER BY total_stops DESC, search_type
