-- Per country: stops and the most frequent non-null violation (ties to the smallest) with its count.
WITH kept AS (
  SELECT country_name, violation FROM stop_ledger WHERE country_name IS NOT NULL
), totals AS (
  SELECT country_name, count(*) AS n FROM kept GROUP BY country_name
), ranked AS (
  SELECT country_name, violation, count(*) AS c,
         row_number() OVER (PARTITION BY country_name ORDER BY count(*) DESC, violation) AS rn
  FROM kept WHERE violation IS NOT NULL GROUP BY country_name, violation
)
SELECT t.country_name, t.n::BIGINT AS total_stops, r.violation AS top_violation,
       coalesce(r.c, 0)::BIGINT AS top_violation_stops
FROM totals t LEFT JOIN ranked r ON r.country_name = t.country_name AND r.rn = 1
ORDER BY t.country_name
