-- Violation spellings sharing a lower-cased, space-trimmed form with at least one other spelling.
WITH spellings AS (
  SELECT violation, count(*) AS stops, lower(trim(violation)) AS canonical_name
  FROM stop_ledger WHERE violation IS NOT NULL GROUP BY violation
), grouped AS (
  SELECT *, count(*) OVER (PARTITION BY canonical_name) AS spellings FROM spellings
)
SELECT canonical_name, violation, stops::BIGINT AS stops, spellings::BIGINT AS spellings
FROM grouped WHERE spellings >= 2
ORDER BY canonical_name, stops DESC, violation
