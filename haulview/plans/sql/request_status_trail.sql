WITH known AS (
    SELECT event.*, status.name
    FROM status_events AS event
    JOIN lookups AS status ON status.kind = 'requeststatuses' AND status.id = event.requeststatus_id
)
SELECT
    request.id AS solicitud_request,
    string_agg(known.name, ' -> ' ORDER BY known.created_at, known.id) AS novedad,
    last(known.name ORDER BY known.created_at, known.id) AS ultimo_estado_novedad,
    max(known.created_at) AS fecha_novedad
FROM requests AS request
LEFT JOIN known ON known.request_id = request.id
WHERE request.created_at >= TIMESTAMP '2026-01-08 12:00'
    AND request.created_at < TIMESTAMP '2026-01-15 12:00'
GROUP BY request.id
