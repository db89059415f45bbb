WITH latest AS (
    SELECT request_id, id AS event_id, requeststatus_id, created_at AS last_event_at
    FROM status_events
    WHERE created_at < TIMESTAMP '2026-01-15 12:00' AND requeststatus_id IS NOT NULL
        AND request_id IN (SELECT id FROM requests)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC, id DESC) = 1
)
SELECT *, epoch(TIMESTAMP '2026-01-15 12:00' - last_event_at) / 3600 AS silent_hours
FROM latest
WHERE last_event_at < TIMESTAMP '2026-01-14 12:00' AND requeststatus_id NOT IN (13, 14, 15)
