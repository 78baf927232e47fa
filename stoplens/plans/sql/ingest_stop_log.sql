-- The raw stop log cleaned into the typed ledger, one row per raw row.
WITH nulled AS (
  SELECT source_row,
         CASE WHEN stop_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE stop_date END AS d,
         CASE WHEN stop_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE stop_time END AS t,
         CASE WHEN country_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE country_name END AS country_name,
         CASE WHEN driver_gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE driver_gender END AS driver_gender,
         CASE WHEN driver_age IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE driver_age END AS age_text,
         CASE WHEN driver_race IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE driver_race END AS driver_race,
         CASE WHEN violation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE violation END AS violation,
         CASE WHEN search_conducted IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE search_conducted END AS searched,
         CASE WHEN search_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE search_type END AS search_type,
         CASE WHEN stop_outcome IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE stop_outcome END AS stop_outcome,
         CASE WHEN drugs_related_stop IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE drugs_related_stop END AS drugs,
         CASE WHEN stop_duration IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE stop_duration END AS stop_duration,
         CASE WHEN vehicle_number IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE vehicle_number END AS vehicle_number
  FROM stop_log
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(d, 1, 4) <> '0000' THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND right(d, 4) <> '0000' THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE)
         END AS pd,
         CASE WHEN regexp_full_match(t, '[0-9]{1,2}:[0-5][0-9](:[0-5][0-9])?')
                   AND TRY_CAST(split_part(t, ':', 1) AS INTEGER) <= 23
              THEN lpad(CAST(TRY_CAST(split_part(t, ':', 1) AS INTEGER) AS VARCHAR), 2, '0') || ':' || split_part(t, ':', 2)
                   || ':' || CASE WHEN split_part(t, ':', 3) = '' THEN '00' ELSE split_part(t, ':', 3) END
         END AS pt,
         CASE WHEN regexp_full_match(age_text, ' *[+-]?[0-9.]+ *')
                   AND trunc(TRY_CAST(trim(age_text) AS DOUBLE)) BETWEEN -2147483648 AND 2147483647
              THEN TRY_CAST(trim(age_text) AS DOUBLE) END AS age_num
  FROM nulled
), med AS (
  SELECT median(age_num) AS m FROM parsed
)
SELECT CAST(source_row + 1 AS BIGINT) AS id,
       pd AS stop_date,
       pt AS stop_time,
       country_name,
       driver_gender,
       CAST(trunc(coalesce(age_num, (SELECT m FROM med))) AS INTEGER) AS driver_age,
       driver_race,
       coalesce(violation, 'Unknown') AS violation,
       CASE WHEN lower(trim(searched)) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(searched)) IN ('false', 'f', 'no', 'n', '0') THEN false END AS search_conducted,
       coalesce(search_type, 'None') AS search_type,
       coalesce(stop_outcome, 'Unknown') AS stop_outcome,
       CASE WHEN lower(trim(drugs)) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(drugs)) IN ('false', 'f', 'no', 'n', '0') THEN false END AS drugs_related_stop,
       coalesce(stop_duration, 'Unknown') AS stop_duration,
       coalesce(vehicle_number, 'VEH' || CAST(source_row AS VARCHAR)) AS vehicle_number,
       CASE WHEN pd IS NOT NULL AND pt IS NOT NULL THEN pd + CAST(pt AS TIME) END AS "timestamp"
FROM parsed
