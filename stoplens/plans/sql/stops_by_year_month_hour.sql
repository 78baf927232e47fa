-- Stops per calendar year, month and hour, for stops with a date and a time.
SELECT CAST(year(stop_date) AS INTEGER) AS stop_year,
       CAST(month(stop_date) AS INTEGER) AS stop_month,
       TRY_CAST(substr(stop_time, 1, 2) AS INTEGER) AS stop_hour,
       count(*)::BIGINT AS total_stops
FROM stop_ledger
WHERE stop_date IS NOT NULL AND stop_time IS NOT NULL
GROUP BY ALL
ORDER BY stop_year, stop_month, stop_hour NULLS FIRST
