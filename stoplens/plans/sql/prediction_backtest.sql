-- Predictor fitted on stops before 2024-01-01, scored on complete stops from that day on.
WITH hist AS (
  SELECT * FROM stop_ledger WHERE stop_date < DATE '2024-01-01'
), o AS (
  SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, stop_outcome,
         row_number() OVER (PARTITION BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop
                            ORDER BY count(*) DESC, stop_outcome) AS rn
  FROM hist WHERE stop_outcome IS NOT NULL
  GROUP BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, stop_outcome
), v AS (
  SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, violation,
         row_number() OVER (PARTITION BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop
                            ORDER BY count(*) DESC, violation) AS rn
  FROM hist WHERE violation IS NOT NULL
  GROUP BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, violation
), ev AS (
  SELECT * FROM stop_ledger
  WHERE stop_date >= DATE '2024-01-01' AND driver_gender IS NOT NULL AND driver_age IS NOT NULL
    AND search_conducted IS NOT NULL AND stop_duration IS NOT NULL AND drugs_related_stop IS NOT NULL
), scored AS (
  SELECT e.stop_outcome, e.violation,
         coalesce(o.stop_outcome, 'warning') AS p_outcome,
         coalesce(v.violation, 'speeding') AS p_violation
  FROM ev e
  LEFT JOIN o ON o.rn = 1 AND o.driver_gender = e.driver_gender AND o.driver_age = e.driver_age
    AND o.search_conducted = e.search_conducted AND o.stop_duration = e.stop_duration
    AND o.drugs_related_stop = e.drugs_related_stop
  LEFT JOIN v ON v.rn = 1 AND v.driver_gender = e.driver_gender AND v.driver_age = e.driver_age
    AND v.search_conducted = e.search_conducted AND v.stop_duration = e.stop_duration
    AND v.drugs_related_stop = e.drugs_related_stop
), totals AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE p_outcome = stop_outcome) AS oh,
         count(*) FILTER (WHERE p_violation = violation) AS vh
  FROM scored
)
SELECT n::BIGINT AS evaluated_stops, oh::BIGINT AS outcome_hits, vh::BIGINT AS violation_hits,
       CASE WHEN n > 0 THEN oh::DOUBLE / n END AS outcome_accuracy,
       CASE WHEN n > 0 THEN vh::DOUBLE / n END AS violation_accuracy
FROM totals
