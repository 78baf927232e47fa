-- Search rates per race, plain and weighted by the stops of each country and violation.
WITH kept AS (
  SELECT country_name, violation, driver_race, search_conducted IS TRUE AS searched FROM stop_ledger
  WHERE country_name IS NOT NULL AND violation IS NOT NULL AND driver_race IS NOT NULL
), strata AS (
  SELECT country_name, violation, count(*) AS weight FROM kept GROUP BY ALL
), own AS (
  SELECT country_name, violation, driver_race, avg(searched::INT) AS rate FROM kept GROUP BY ALL
), adjusted AS (
  SELECT driver_race, 100 * sum(weight * rate) / sum(weight) AS rate,
         100 * sum(weight)::DOUBLE / (SELECT count(*) FROM kept) AS covered
  FROM own JOIN strata USING (country_name, violation) GROUP BY driver_race
), plain AS (
  SELECT driver_race, count(*) AS stops, count(*) FILTER (searched) AS searches FROM kept GROUP BY driver_race
)
SELECT driver_race, stops AS total_stops, searches AS total_searches, 100 * searches::DOUBLE / stops AS search_rate_percentage,
       rate AS adjusted_search_rate_percentage, covered AS covered_percentage
FROM plain JOIN adjusted USING (driver_race)
