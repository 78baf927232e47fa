-- Outcomes of first and later stops of plates stopped at least twice (first = smallest id).
WITH plated AS (
  SELECT vehicle_number, stop_outcome, id FROM stop_ledger WHERE vehicle_number IS NOT NULL
), repeat_plates AS (
  SELECT vehicle_number, min(id) AS first_id FROM plated GROUP BY vehicle_number HAVING count(*) >= 2
), tagged AS (
  SELECT p.stop_outcome, p.id = r.first_id AS is_first
  FROM plated p JOIN repeat_plates r ON p.vehicle_number = r.vehicle_number
), counted AS (
  SELECT stop_outcome,
         count(*) FILTER (WHERE is_first) AS f,
         count(*) FILTER (WHERE NOT is_first) AS l
  FROM tagged GROUP BY stop_outcome
), totals AS (
  SELECT *, sum(f) OVER () AS tf, sum(l) OVER () AS tl FROM counted
)
SELECT stop_outcome, f::BIGINT AS first_stops, l::BIGINT AS later_stops,
       CASE WHEN tf > 0 THEN ((20000 * f + tf) // (2 * tf)) / 100.0 END AS first_stop_share,
       CASE WHEN tl > 0 THEN ((20000 * l + tl) // (2 * tl)) / 100.0 END AS later_stop_share
FROM totals ORDER BY later_stops DESC, stop_outcome NULLS FIRST
