-- Country spellings sharing a lower-cased, space-trimmed form with at least one other spelling.
WITH spellings AS (
  SELECT country_name, count(*) AS stops, lower(trim(country_name)) AS canonical_name
  FROM stop_ledger WHERE country_name IS NOT NULL GROUP BY country_name
), grouped AS (
  SELECT *, count(*) OVER (PARTITION BY canonical_name) AS spellings FROM spellings
)
SELECT canonical_name, country_name, stops::BIGINT AS stops, spellings::BIGINT AS spellings
FROM grouped WHERE spellings >= 2
ORDER BY canonical_name, stops DESC, country_name
