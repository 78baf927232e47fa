-- Exact median age (middle-pair mean) and the number of ages.
SELECT median(driver_age)::DOUBLE AS median_age, count(driver_age)::BIGINT AS ages_counted
FROM stop_ledger
