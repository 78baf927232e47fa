-- Distinct feed events per non-null violation.
WITH events AS (SELECT DISTINCT * FROM stop_feed)
SELECT violation AS "Violation", count(*)::BIGINT AS "Count"
FROM events WHERE violation IS NOT NULL GROUP BY violation
