-- Headline counts per country; stops without a country form one NULL row.
SELECT country_name,
       count(*)::BIGINT AS total_stops,
       count(*) FILTER (WHERE contains(lower(stop_outcome), 'arrest'))::BIGINT AS total_arrests,
       count(*) FILTER (WHERE contains(lower(stop_outcome), 'warning'))::BIGINT AS total_warnings,
       count(*) FILTER (WHERE drugs_related_stop)::BIGINT AS drug_related_stops,
       count(*) FILTER (WHERE search_conducted)::BIGINT AS total_searches
FROM stop_ledger
GROUP BY country_name
ORDER BY country_name NULLS FIRST
