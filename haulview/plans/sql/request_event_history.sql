WITH statuses AS (SELECT id, name FROM lookups WHERE kind = 'requeststatuses'),
elements AS (
    SELECT request_id, created_at, id, {
        'evento_id': id,
        'fecha_hora': strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'),
        'estado_anterior': (SELECT name FROM statuses WHERE id = requeststatatusold_id),
        'estado_actual': (SELECT name FROM statuses WHERE id = requeststatus_id),
        'comentario': comment
    } AS element
    FROM status_events
),
histories AS (
    SELECT request_id, list(element ORDER BY created_at, id) AS history
    FROM elements
    GROUP BY request_id
)
SELECT
    id AS solicitud_request,
    coalesce(len(history), 0) AS event_count,
    to_json(history)::VARCHAR AS eventos_detalle
FROM requests
LEFT JOIN histories ON request_id = id
WHERE created_at >= TIMESTAMP '2026-01-08 12:00' AND created_at < TIMESTAMP '2026-01-15 12:00'
