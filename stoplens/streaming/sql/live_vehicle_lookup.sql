-- Each distinct feed event with the record of its plate in the ledger.
SELECT event_id, vehicle_number, coalesce(stops, 0) AS ledger_stops, coalesce(arrests, 0) AS ledger_arrests,
       coalesce(searches, 0) AS ledger_searches, coalesce(drug_stops, 0) AS ledger_drug_stops, last_stop_date
FROM (SELECT DISTINCT event_id, vehicle_number FROM stop_feed)
LEFT JOIN (
  SELECT vehicle_number, count(*) AS stops, count(*) FILTER (lower(stop_outcome) = 'arrest') AS arrests,
         count(*) FILTER (search_conducted) AS searches, count(*) FILTER (drugs_related_stop) AS drug_stops,
         max(stop_date) AS last_stop_date
  FROM stop_ledger GROUP BY vehicle_number
) USING (vehicle_number)
