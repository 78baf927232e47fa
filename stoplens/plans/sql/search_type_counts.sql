-- Searched stops per search type (comma-joined values are one type).
SELECT search_type, count(*)::BIGINT AS stops
FROM stop_ledger WHERE search_conducted AND search_type IS NOT NULL
GROUP BY search_type ORDER BY stops DESC, search_type
