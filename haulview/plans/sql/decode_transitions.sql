WITH statuses AS (SELECT id, name FROM lookups WHERE kind = 'requeststatuses')
SELECT
    id AS evento_id,
    request_id,
    created_at AS fecha_hora,
    (SELECT name FROM statuses WHERE id = requeststatatusold_id) AS estado_anterior,
    (SELECT name FROM statuses WHERE id = requeststatus_id) AS estado_actual,
    comment AS comentario,
    requeststatatusold_id IS NULL AS is_genesis,
    EXISTS (SELECT 1 FROM statuses WHERE id = requeststatus_id) AS status_known
FROM status_events
