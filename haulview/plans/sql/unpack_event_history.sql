WITH statuses AS (SELECT id, name FROM lookups WHERE kind = 'requeststatuses')
SELECT
    request_id AS solicitud_request,
    row_number() OVER (PARTITION BY request_id ORDER BY created_at, id) AS step,
    id AS evento_id,
    created_at AS fecha_hora,
    (SELECT name FROM statuses WHERE id = requeststatatusold_id) AS estado_anterior,
    (SELECT name FROM statuses WHERE id = requeststatus_id) AS estado_actual,
    comment AS comentario
FROM status_events
WHERE request_id IN (
    SELECT id
    FROM requests
    WHERE created_at >= TIMESTAMP '2026-01-08 12:00' AND created_at < TIMESTAMP '2026-01-15 12:00'
)
