-- Per driver race: searched stops, those that were drug-related, and that share.
WITH counted AS (
  SELECT driver_race, count(*) AS n, count(*) FILTER (WHERE drugs_related_stop) AS g
  FROM stop_ledger WHERE driver_race IS NOT NULL AND search_conducted
  GROUP BY driver_race
)
SELECT driver_race, n::BIGINT AS total_searches, g::BIGINT AS drug_finds,
       ((20000 * g + n) // (2 * n)) / 100.0 AS hit_rate_percentage
FROM counted ORDER BY hit_rate_percentage DESC, driver_race
