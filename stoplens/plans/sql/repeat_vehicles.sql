-- Plates with at least two stops, with their first and last stop dates.
SELECT vehicle_number, count(*)::BIGINT AS total_stops,
       min(stop_date) AS first_stop_date, max(stop_date) AS last_stop_date
FROM stop_ledger WHERE vehicle_number IS NOT NULL
GROUP BY vehicle_number HAVING count(*) >= 2
