-- NULLs per ledger column and the total rows.
SELECT column_name, null_rows::BIGINT AS null_rows, total_rows::BIGINT AS total_rows FROM (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows, count(*) AS total_rows FROM stop_ledger
  UNION ALL SELECT 'stop_date', count(*) FILTER (WHERE stop_date IS NULL), count(*) FROM stop_ledger
  UNION ALL SELECT 'stop_time', count(*) FILTER (WHERE stop_time IS NULL), count(*) FROM stop_ledger
  UNION ALL SELECT 'country_name', count(*) FILTER (WHERE country_name IS NULL), count(*) FROM stop_ledger
  UNION ALL SELECT 'driver_gender', count(*) FILTER (WHERE driver_gender IS NULL), count(*) FROM stop_ledger
  UNION ALL SELECT 'driver_age', count(*) FILTER (WHERE driver_age IS NULL), count(*) FROM stop_ledger
  UNION ALL SELECT 'driver_race', count(*) FILTER (WHERE driver_race IS NULL), count(*) FROM stop_ledger
  UNION ALL SELECT 'violation', count(*) FILTER (WHERE violation IS NULL), count(*) FROM stop_ledger
  UNION ALL SELECT 'search_conducted', count(*) FILTER (WHERE search_conducted IS NULL), count(*) FROM stop_ledger
  UNION ALL SELECT 'search_type', count(*) FILTER (WHERE search_type IS NULL), count(*) FROM stop_ledger
  UNION ALL SELECT 'stop_outcome', count(*) FILTER (WHERE stop_outcome IS NULL), count(*) FROM stop_ledger
  UNION ALL SELECT 'drugs_related_stop', count(*) FILTER (WHERE drugs_related_stop IS NULL), count(*) FROM stop_ledger
  UNION ALL SELECT 'stop_duration', count(*) FILTER (WHERE stop_duration IS NULL), count(*) FROM stop_ledger
  UNION ALL SELECT 'vehicle_number', count(*) FILTER (WHERE vehicle_number IS NULL), count(*) FROM stop_ledger
  UNION ALL SELECT 'timestamp', count(*) FILTER (WHERE "timestamp" IS NULL), count(*) FROM stop_ledger
)
