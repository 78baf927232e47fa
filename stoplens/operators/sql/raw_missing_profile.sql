-- Missing and present rows per raw column (every column but source_row).
WITH cells AS (
  SELECT 'stop_date' AS column_name, stop_date AS v FROM stop_log
  UNION ALL SELECT 'stop_time' AS column_name, stop_time AS v FROM stop_log
  UNION ALL SELECT 'county_name' AS column_name, county_name AS v FROM stop_log
  UNION ALL SELECT 'country_name' AS column_name, country_name AS v FROM stop_log
  UNION ALL SELECT 'driver_gender' AS column_name, driver_gender AS v FROM stop_log
  UNION ALL SELECT 'driver_age' AS column_name, driver_age AS v FROM stop_log
  UNION ALL SELECT 'driver_race' AS column_name, driver_race AS v FROM stop_log
  UNION ALL SELECT 'violation' AS column_name, violation AS v FROM stop_log
  UNION ALL SELECT 'search_conducted' AS column_name, search_conducted AS v FROM stop_log
  UNION ALL SELECT 'search_type' AS column_name, search_type AS v FROM stop_log
  UNION ALL SELECT 'stop_outcome' AS column_name, stop_outcome AS v FROM stop_log
  UNION ALL SELECT 'drugs_related_stop' AS column_name, drugs_related_stop AS v FROM stop_log
  UNION ALL SELECT 'stop_duration' AS column_name, stop_duration AS v FROM stop_log
  UNION ALL SELECT 'vehicle_number' AS column_name, vehicle_number AS v FROM stop_log
  UNION ALL SELECT 'officer_notes' AS column_name, officer_notes AS v FROM stop_log
), flagged AS (
  SELECT column_name,
         v IS NULL OR v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS missing
  FROM cells
)
SELECT column_name,
       count(*) FILTER (WHERE missing)::BIGINT AS missing_rows,
       count(*) FILTER (WHERE NOT missing)::BIGINT AS present_rows,
       count(*) FILTER (WHERE NOT missing) = 0 AS all_missing
FROM flagged GROUP BY column_name
