-- Mean minutes (leading number of the duration label, else 0) per outcome, exact half-up to 2 places.
WITH minutes AS (
  SELECT stop_outcome,
         coalesce(TRY_CAST(regexp_extract(stop_duration, '^ *[+]?([0-9]+)', 1) AS HUGEINT), 0) AS m
  FROM stop_ledger
  WHERE stop_duration IS NOT NULL
), sums AS (
  SELECT stop_outcome, sum(m) AS t, count(*) AS n FROM minutes GROUP BY stop_outcome
)
SELECT stop_outcome, (((200 * t + n) // (2 * n)) / 100.0)::DOUBLE AS avg_stop_duration_minutes
FROM sums
ORDER BY avg_stop_duration_minutes DESC, stop_outcome ASC NULLS FIRST
