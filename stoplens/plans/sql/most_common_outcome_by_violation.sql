-- Per violation: stops and the most frequent non-null outcome (ties to the smallest) with its count.
WITH kept AS (
  SELECT violation, stop_outcome FROM stop_ledger WHERE violation IS NOT NULL
), totals AS (
  SELECT violation, count(*) AS n FROM kept GROUP BY violation
), ranked AS (
  SELECT violation, stop_outcome, count(*) AS c,
         row_number() OVER (PARTITION BY violation ORDER BY count(*) DESC, stop_outcome) AS rn
  FROM kept WHERE stop_outcome IS NOT NULL GROUP BY violation, stop_outcome
)
SELECT t.violation, t.n::BIGINT AS total_stops, r.stop_outcome AS top_outcome,
       coalesce(r.c, 0)::BIGINT AS top_outcome_stops
FROM totals t LEFT JOIN ranked r ON r.violation = t.violation AND r.rn = 1
ORDER BY t.violation
