-- The country (NULL included) with the most searched stops; ties to the smaller name, NULL first.
SELECT country_name, count(*)::BIGINT AS total_searches
FROM stop_ledger WHERE search_conducted
GROUP BY country_name
ORDER BY total_searches DESC, country_name ASC NULLS FIRST
LIMIT 1
