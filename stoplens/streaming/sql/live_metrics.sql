-- Headline counts over distinct feed events (a resent event is an exact copy).
WITH events AS (SELECT DISTINCT * FROM stop_feed)
SELECT count(*)::BIGINT AS total_stops,
       count(*) FILTER (WHERE contains(lower(stop_outcome), 'arrest'))::BIGINT AS total_arrests,
       count(*) FILTER (WHERE contains(lower(stop_outcome), 'warning'))::BIGINT AS total_warnings,
       count(*) FILTER (WHERE drugs_related_stop)::BIGINT AS drug_related_stops,
       count(*) FILTER (WHERE search_conducted)::BIGINT AS total_searches
FROM events
