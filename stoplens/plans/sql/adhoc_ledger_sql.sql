-- The default ad hoc query: stops per calendar year and outcome.
SELECT CAST(year(stop_date) AS INTEGER) AS stop_year, stop_outcome, count(*)::BIGINT AS stops
FROM stop_ledger GROUP BY ALL
