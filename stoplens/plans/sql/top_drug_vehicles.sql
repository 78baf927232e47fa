-- Ten plates with the most drug-related stops; ties go to the smaller plate, NULL first.
SELECT vehicle_number, count(*)::BIGINT AS drug_stop_count
FROM stop_ledger
WHERE drugs_related_stop
GROUP BY vehicle_number
ORDER BY drug_stop_count DESC, vehicle_number ASC NULLS FIRST
LIMIT 10
