-- Stops per non-null outcome.
SELECT stop_outcome, count(*)::BIGINT AS stops
FROM stop_ledger WHERE stop_outcome IS NOT NULL
GROUP BY stop_outcome ORDER BY stops DESC, stop_outcome
