-- Per plate: stops, arrests, searches and drug-related stops.
SELECT vehicle_number, count(*)::BIGINT AS total_stops,
       count(*) FILTER (WHERE lower(stop_outcome) = 'arrest')::BIGINT AS total_arrests,
       count(*) FILTER (WHERE search_conducted)::BIGINT AS total_searches,
       count(*) FILTER (WHERE drugs_related_stop)::BIGINT AS drug_stops
FROM stop_ledger WHERE vehicle_number IS NOT NULL
GROUP BY vehicle_number
