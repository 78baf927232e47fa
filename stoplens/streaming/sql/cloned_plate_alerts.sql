-- Pairs of feed events with one plate, two countries and times at most six hours apart.
WITH events AS (
    SELECT event_id, any_value(vehicle_number) AS vehicle_number, any_value(country_name) AS country_name,
           any_value("timestamp") AS stopped_at
    FROM stop_feed
    GROUP BY event_id
),
traced AS (
    SELECT *, lower(replace(vehicle_number, ' ', '')) AS plate, lower(trim(country_name)) AS country
    FROM events
    WHERE stopped_at IS NOT NULL AND lower(replace(vehicle_number, ' ', '')) NOT IN ('', 'noplate')
)
SELECT a.event_id AS earlier_event_id, b.event_id AS later_event_id, b.vehicle_number,
       a.country_name AS earlier_country, b.country_name AS later_country,
       a.stopped_at AS earlier_time, b.stopped_at AS later_time
FROM traced a
JOIN traced b ON a.plate = b.plate AND a.country <> b.country
    AND (a.stopped_at, a.event_id) < (b.stopped_at, b.event_id)
    AND b.stopped_at - a.stopped_at <= INTERVAL 6 HOUR
