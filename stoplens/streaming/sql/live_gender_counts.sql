-- Distinct feed events per non-null driver gender.
WITH events AS (SELECT DISTINCT * FROM stop_feed)
SELECT driver_gender AS "Gender", count(*)::BIGINT AS "Count"
FROM events WHERE driver_gender IS NOT NULL GROUP BY driver_gender
