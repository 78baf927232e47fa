-- Per profile of the five keys: stops, and most frequent non-null outcome and violation (ties to the smallest).
WITH h AS (
  SELECT * FROM stop_ledger
  WHERE driver_gender IS NOT NULL AND driver_age IS NOT NULL AND search_conducted IS NOT NULL
    AND stop_duration IS NOT NULL AND drugs_related_stop IS NOT NULL
), g AS (
  SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, count(*) AS n
  FROM h GROUP BY ALL
), o AS (
  SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, stop_outcome,
         row_number() OVER (PARTITION BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop
                            ORDER BY count(*) DESC, stop_outcome) AS rn
  FROM h WHERE stop_outcome IS NOT NULL
  GROUP BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, stop_outcome
), v AS (
  SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, violation,
         row_number() OVER (PARTITION BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop
                            ORDER BY count(*) DESC, violation) AS rn
  FROM h WHERE violation IS NOT NULL
  GROUP BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, violation
)
SELECT g.driver_gender, g.driver_age, g.search_conducted, g.stop_duration, g.drugs_related_stop,
       g.n::BIGINT AS stops, o.stop_outcome AS predicted_outcome, v.violation AS predicted_violation
FROM g
LEFT JOIN o ON o.rn = 1 AND o.driver_gender = g.driver_gender AND o.driver_age = g.driver_age
  AND o.search_conducted = g.search_conducted AND o.stop_duration = g.stop_duration
  AND o.drugs_related_stop = g.drugs_related_stop
LEFT JOIN v ON v.rn = 1 AND v.driver_gender = g.driver_gender AND v.driver_age = g.driver_age
  AND v.search_conducted = g.search_conducted AND v.stop_duration = g.stop_duration
  AND v.drugs_related_stop = g.drugs_related_stop
