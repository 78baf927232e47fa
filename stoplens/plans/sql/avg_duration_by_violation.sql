-- Mean minutes (leading number of the duration label, else 0) per violation, exact half-up to 2 places.
WITH minutes AS (
  SELECT violation,
         coalesce(TRY_CAST(regexp_extract(stop_duration, '^ *[+]?([0-9]+)', 1) AS HUGEINT), 0) AS m
  FROM stop_ledger
  WHERE stop_duration IS NOT NULL
), sums AS (
  SELECT violation, sum(m) AS t, count(*) AS n FROM minutes GROUP BY violation
)
SELECT violation, (((200 * t + n) // (2 * n)) / 100.0)::DOUBLE AS avg_stop_duration_minutes
FROM sums
ORDER BY avg_stop_duration_minutes DESC, violation ASC NULLS FIRST
