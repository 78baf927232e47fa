-- Requests scored by the most frequent outcome and violation among matching past stops, with a summary.
WITH o AS (
  SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, stop_outcome,
         row_number() OVER (PARTITION BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop
                            ORDER BY count(*) DESC, stop_outcome) AS rn
  FROM stop_ledger WHERE stop_outcome IS NOT NULL
  GROUP BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, stop_outcome
), v AS (
  SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, violation,
         row_number() OVER (PARTITION BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop
                            ORDER BY count(*) DESC, violation) AS rn
  FROM stop_ledger WHERE violation IS NOT NULL
  GROUP BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, violation
), req AS (
  SELECT *,
         CASE search_conducted WHEN '1' THEN true WHEN '0' THEN false END AS s_flag,
         CASE drugs_related_stop WHEN '1' THEN true WHEN '0' THEN false END AS d_flag
  FROM outcome_requests
), matched AS (
  SELECT r.request_id, count(l.id) AS n
  FROM req r LEFT JOIN stop_ledger l
    ON l.driver_gender = r.driver_gender AND l.driver_age = r.driver_age
   AND l.search_conducted = r.s_flag AND l.stop_duration = r.stop_duration
   AND l.drugs_related_stop = r.d_flag
  GROUP BY r.request_id
)
SELECT r.request_id,
       coalesce(r.driver_gender IN ('male', 'female')
                AND r.driver_age BETWEEN 16 AND 100
                AND r.search_conducted IN ('0', '1')
                AND r.drugs_related_stop IN ('0', '1')
                AND r.stop_duration IN (SELECT stop_duration FROM stop_ledger WHERE stop_duration IS NOT NULL),
                false) AS is_valid,
       m.n::BIGINT AS matched_stops,
       coalesce(o.stop_outcome, 'warning') AS predicted_outcome,
       coalesce(v.violation, 'speeding') AS predicted_violation,
       'A ' || coalesce(r.driver_age::VARCHAR, 'unknown') || '-year-old '
         || coalesce(r.driver_gender, 'unknown') || ' driver in ' || coalesce(r.county_name, 'unknown')
         || ' was stopped at ' || coalesce(strftime(try_strptime(r.stop_time, '%H:%M:%S'), '%I:%M %p'), 'unknown')
         || ' on ' || coalesce(strftime(r.stop_date, '%B %d, %Y'), 'unknown') || '. '
         || CASE WHEN r.search_conducted = '1' THEN 'A search was conducted' ELSE 'No search was conducted' END
         || ', and the stop '
         || CASE WHEN r.drugs_related_stop = '1' THEN 'was drug-related' ELSE 'was not drug-related' END
         || '.' AS summary
FROM req r
JOIN matched m ON m.request_id = r.request_id
LEFT JOIN o ON o.rn = 1 AND o.driver_gender = r.driver_gender AND o.driver_age = r.driver_age
  AND o.search_conducted = r.s_flag AND o.stop_duration = r.stop_duration AND o.drugs_related_stop = r.d_flag
LEFT JOIN v ON v.rn = 1 AND v.driver_gender = r.driver_gender AND v.driver_age = r.driver_age
  AND v.search_conducted = r.s_flag AND v.stop_duration = r.stop_duration AND v.drugs_related_stop = r.d_flag
