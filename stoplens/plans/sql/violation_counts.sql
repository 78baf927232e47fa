-- Stops per non-null violation, compared exactly.
SELECT violation AS "Violation", count(*)::BIGINT AS "Count"
FROM stop_ledger WHERE violation IS NOT NULL
GROUP BY violation ORDER BY "Count" DESC, "Violation"
