-- Stops per non-null duration label.
SELECT stop_duration, count(*)::BIGINT AS stops
FROM stop_ledger WHERE stop_duration IS NOT NULL
GROUP BY stop_duration ORDER BY stops DESC, stop_duration
