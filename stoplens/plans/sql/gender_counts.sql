-- Stops per non-null driver gender, compared exactly.
SELECT driver_gender AS "Gender", count(*)::BIGINT AS "Count"
FROM stop_ledger WHERE driver_gender IS NOT NULL
GROUP BY driver_gender ORDER BY "Count" DESC, "Gender"
