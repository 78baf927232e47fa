-- Each text column takes the most frequent spelling; rows equal but for their id are one stop.
WITH named AS (
  SELECT * REPLACE (CASE lower(trim(driver_gender, ' ')) WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE driver_gender END AS driver_gender)
  FROM stop_ledger
), country AS (
  SELECT lower(trim(v, ' ')) AS k, first(v ORDER BY n DESC, v) AS s FROM (SELECT country_name AS v, count(*) AS n FROM named GROUP BY 1) GROUP BY 1
), gender AS (
  SELECT lower(trim(v, ' ')) AS k, first(v ORDER BY n DESC, v) AS s FROM (SELECT driver_gender AS v, count(*) AS n FROM named GROUP BY 1) GROUP BY 1
), race AS (
  SELECT lower(trim(v, ' ')) AS k, first(v ORDER BY n DESC, v) AS s FROM (SELECT driver_race AS v, count(*) AS n FROM named GROUP BY 1) GROUP BY 1
), offence AS (
  SELECT lower(trim(v, ' ')) AS k, first(v ORDER BY n DESC, v) AS s FROM (SELECT violation AS v, count(*) AS n FROM named GROUP BY 1) GROUP BY 1
), search AS (
  SELECT lower(trim(v, ' ')) AS k, first(v ORDER BY n DESC, v) AS s FROM (SELECT search_type AS v, count(*) AS n FROM named GROUP BY 1) GROUP BY 1
), outcome AS (
  SELECT lower(trim(v, ' ')) AS k, first(v ORDER BY n DESC, v) AS s FROM (SELECT stop_outcome AS v, count(*) AS n FROM named GROUP BY 1) GROUP BY 1
), duration AS (
  SELECT lower(trim(v, ' ')) AS k, first(v ORDER BY n DESC, v) AS s FROM (SELECT stop_duration AS v, count(*) AS n FROM named GROUP BY 1) GROUP BY 1
), plate AS (
  SELECT lower(replace(v, ' ', '')) AS k, first(v ORDER BY n DESC, v) AS s FROM (SELECT vehicle_number AS v, count(*) AS n FROM named GROUP BY 1) GROUP BY 1
)
SELECT min(id) AS id, stop_date, stop_time, country.s AS country_name, gender.s AS driver_gender, driver_age, race.s AS driver_race,
       offence.s AS violation, search_conducted, search.s AS search_type, outcome.s AS stop_outcome, drugs_related_stop,
       duration.s AS stop_duration, plate.s AS vehicle_number, "timestamp", count(*) AS times_recorded
FROM named
LEFT JOIN country ON country.k = lower(trim(country_name, ' '))
LEFT JOIN gender ON gender.k = lower(trim(driver_gender, ' '))
LEFT JOIN race ON race.k = lower(trim(driver_race, ' '))
LEFT JOIN offence ON offence.k = lower(trim(violation, ' '))
LEFT JOIN search ON search.k = lower(trim(search_type, ' '))
LEFT JOIN outcome ON outcome.k = lower(trim(stop_outcome, ' '))
LEFT JOIN duration ON duration.k = lower(trim(stop_duration, ' '))
LEFT JOIN plate ON plate.k = lower(replace(vehicle_number, ' ', ''))
GROUP BY ALL
