-- A request is valid when it respects the form's limits and names a duration seen in the ledger.
SELECT r.request_id,
       coalesce(r.driver_gender IN ('male', 'female')
                AND r.driver_age BETWEEN 16 AND 100
                AND r.search_conducted IN ('0', '1')
                AND r.drugs_related_stop IN ('0', '1')
                AND r.stop_duration IN (SELECT stop_duration FROM stop_ledger WHERE stop_duration IS NOT NULL),
                false) AS is_valid
FROM outcome_requests r
