WITH everything AS (
    SELECT 'requests' AS origin, id, COLUMNS('_id$') FROM requests
    UNION ALL BY NAME
    SELECT 'status_events' AS origin, id, COLUMNS('_id$') FROM status_events
    UNION ALL BY NAME
    SELECT 'bookings' AS origin, id, COLUMNS('_id$') FROM bookings
    UNION ALL BY NAME
    SELECT 'booking_addresses' AS origin, id, COLUMNS('_id$') FROM booking_addresses
    UNION ALL BY NAME
    SELECT 'consecutive_ministries' AS origin, id, COLUMNS('_id$') FROM consecutive_ministries
    UNION ALL BY NAME
    SELECT 'comply_destinations' AS origin, id, COLUMNS('_id$') FROM comply_destinations
    UNION ALL BY NAME
    SELECT 'liquidations' AS origin, id, COLUMNS('_id$') FROM liquidations
    UNION ALL BY NAME
    SELECT 'registry' AS origin, kind, id, COLUMNS('_id$') FROM registry
    UNION ALL BY NAME
    SELECT 'lookups' AS origin, kind, id, COLUMNS('_id$') FROM lookups
),
uses AS (
    SELECT origin || '.' || name AS link, value
    FROM (UNPIVOT everything ON COLUMNS('_id$') INTO NAME name VALUE value)
),
ids AS (
    SELECT DISTINCT concat_ws('.', origin, kind) AS candidate, id FROM everything
    WHERE id IS NOT NULL
),
links AS (SELECT link, count(DISTINCT value) AS link_values, count(*) AS filled FROM uses GROUP BY link),
candidates AS (SELECT candidate, count(*) AS candidate_ids FROM ids GROUP BY candidate),
pairs AS (
    SELECT link, candidate, count(DISTINCT value) AS shared_values, count(*) AS matches
    FROM uses JOIN ids ON id = value GROUP BY ALL
)
SELECT
    link, candidate, link_values, candidate_ids, shared_values,
    matches / filled AS matched_share,
    shared_values / (link_values + candidate_ids - shared_values) AS similarity,
    rank() OVER (PARTITION BY link ORDER BY similarity DESC) AS candidate_rank
FROM pairs JOIN links USING (link) JOIN candidates USING (candidate)
