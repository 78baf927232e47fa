-- Ten plates searched most often; ties go to the smaller plate, NULL first.
SELECT vehicle_number, count(*)::BIGINT AS search_count
FROM stop_ledger
WHERE search_conducted
GROUP BY vehicle_number
ORDER BY search_count DESC, vehicle_number ASC NULLS FIRST
LIMIT 10
