SELECT
    request.id AS request_id,
    count(event.id) AS event_count,
    count(event.id) - count(requeststatatusold_id) AS genesis_count,
    CASE
        WHEN event_count = 0 THEN 'no_events'
        WHEN genesis_count = 0 THEN 'no_genesis'
        WHEN genesis_count > 1 THEN 'several_genesis'
        WHEN first(requeststatatusold_id ORDER BY event.created_at, event.id) IS NOT NULL
            THEN 'genesis_not_first'
        ELSE 'ok'
    END AS verdict
FROM requests AS request
LEFT JOIN status_events AS event ON event.request_id = request.id
GROUP BY request.id
