WITH latest AS (
    SELECT event.*, status.name
    FROM status_events AS event
    JOIN lookups AS status ON status.kind = 'requeststatuses' AND status.id = event.requeststatus_id
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC, event.id DESC) = 1
)
SELECT
    request_id,
    request.requeststatus_id AS own_status_id,
    latest.id AS event_id,
    latest.requeststatus_id AS event_status_id,
    latest.name AS event_status,
    latest.created_at AS event_at
FROM requests AS request
JOIN latest ON request_id = request.id
WHERE request.requeststatus_id IS DISTINCT FROM latest.requeststatus_id
