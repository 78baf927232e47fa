-- The five rows with the smallest ids.
SELECT * FROM stop_ledger ORDER BY id LIMIT 5
