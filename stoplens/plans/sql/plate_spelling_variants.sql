-- Plates equal to at least one other plate once spaces are removed and case is ignored.
SELECT vehicle_number, lower(replace(vehicle_number, ' ', '')) AS common_plate, count(*) AS total_stops
FROM stop_ledger
WHERE lower(replace(vehicle_number, ' ', '')) IN (
  SELECT lower(replace(vehicle_number, ' ', '')) FROM stop_ledger GROUP BY 1 HAVING count(DISTINCT vehicle_number) > 1
)
GROUP BY vehicle_number
