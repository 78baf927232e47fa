-- Exact median age per violation.
SELECT violation, count(*)::BIGINT AS ages_counted, median(driver_age)::DOUBLE AS median_age
FROM stop_ledger WHERE violation IS NOT NULL AND driver_age IS NOT NULL
GROUP BY violation ORDER BY violation
