-- Present raw values that cannot be read as a date, a clock time, an INT age or a flag.
WITH cells AS (
  SELECT source_row, 'stop_date' AS column_name, stop_date AS raw_value FROM stop_log
  UNION ALL SELECT source_row, 'stop_time', stop_time FROM stop_log
  UNION ALL SELECT source_row, 'driver_age', driver_age FROM stop_log
  UNION ALL SELECT source_row, 'search_conducted', search_conducted FROM stop_log
  UNION ALL SELECT source_row, 'drugs_related_stop', drugs_related_stop FROM stop_log
), present AS (
  SELECT * FROM cells
  WHERE raw_value IS NOT NULL
    AND raw_value NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
), checked AS (
  SELECT *,
         CASE column_name
           WHEN 'stop_date' THEN
             (regexp_full_match(raw_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(raw_value, 1, 4) <> '0000' AND try_strptime(raw_value, '%Y-%m-%d') IS NOT NULL)
             OR (regexp_full_match(raw_value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND right(raw_value, 4) <> '0000' AND try_strptime(raw_value, '%m/%d/%Y') IS NOT NULL)
           WHEN 'stop_time' THEN
             regexp_full_match(raw_value, '[0-9]{1,2}:[0-5][0-9](:[0-5][0-9])?')
             AND TRY_CAST(split_part(raw_value, ':', 1) AS INTEGER) <= 23
           WHEN 'driver_age' THEN
             coalesce(regexp_full_match(raw_value, ' *[+-]?[0-9.]+ *')
                      AND trunc(TRY_CAST(trim(raw_value) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647, false)
           ELSE lower(trim(raw_value)) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0')
         END AS readable
  FROM present
)
SELECT CAST(source_row AS BIGINT) AS source_row, column_name, raw_value FROM checked WHERE NOT readable
