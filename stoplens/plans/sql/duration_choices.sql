-- Distinct non-null durations with the smallest id holding each.
SELECT stop_duration, min(id)::BIGINT AS first_id
FROM stop_ledger WHERE stop_duration IS NOT NULL
GROUP BY stop_duration ORDER BY first_id
