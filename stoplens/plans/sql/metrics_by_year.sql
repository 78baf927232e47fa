-- Headline counts per calendar year of the stop; undated stops form one NULL row.
SELECT CAST(year(stop_date) AS INTEGER) AS stop_year,
       count(*)::BIGINT AS total_stops,
       count(*) FILTER (WHERE contains(lower(stop_outcome), 'arrest'))::BIGINT AS total_arrests,
       count(*) FILTER (WHERE contains(lower(stop_outcome), 'warning'))::BIGINT AS total_warnings,
       count(*) FILTER (WHERE drugs_related_stop)::BIGINT AS drug_related_stops,
       count(*) FILTER (WHERE search_conducted)::BIGINT AS total_searches
FROM stop_ledger
GROUP BY year(stop_date)
ORDER BY stop_year NULLS FIRST
