WITH events AS (
    SELECT date_trunc('month', min(sent_at) AT TIME ZONE 'UTC')::DATE AS update_month,
           any_value(stop_outcome) AS stop_outcome,
           any_value(drugs_related_stop) AS drugs_related_stop,
           any_value(search_conducted) AS search_conducted
    FROM stop_feed
    GROUP BY event_id
),
stops AS (
    SELECT NULL::DATE AS update_month, stop_outcome, drugs_related_stop, search_conducted FROM stop_ledger
    UNION ALL
    SELECT * FROM events
),
monthly AS (
    SELECT update_month,
           count(*) AS stops,
           count(*) FILTER (contains(lower(stop_outcome), 'arrest')) AS arrests,
           count(*) FILTER (contains(lower(stop_outcome), 'warning')) AS warnings,
           count(*) FILTER (drugs_related_stop) AS drug_stops,
           count(*) FILTER (search_conducted) AS searches
    FROM stops
    GROUP BY update_month
),
running AS (
    SELECT update_month,
           stops AS new_stops,
           sum(stops) OVER so_far AS total_stops,
           sum(arrests) OVER so_far AS total_arrests,
           sum(warnings) OVER so_far AS total_warnings,
           sum(drug_stops) OVER so_far AS drug_related_stops,
           sum(searches) OVER so_far AS total_searches
    FROM monthly
    WINDOW so_far AS (ORDER BY update_month NULLS FIRST)
)
SELECT * FROM running WHERE update_month IS NOT NULL
