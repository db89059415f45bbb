WITH statuses AS (SELECT id, name FROM lookups WHERE kind = 'requeststatuses'),
elements AS (
    SELECT request_id, {
        'evento_id': id,
        'fecha_hora': repeat('0', 26),
        'estado_anterior': (SELECT name FROM statuses WHERE id = requeststatatusold_id),
        'estado_actual': (SELECT name FROM statuses WHERE id = requeststatus_id),
        'comentario': comment
    } AS element
    FROM status_events
),
histories AS (
    SELECT request_id, count(*) AS events, strlen(to_json(list(element))::VARCHAR) AS bytes
    FROM elements
    GROUP BY request_id
)
SELECT
    created_at::DATE AS created_day,
    count(*) AS request_count,
    avg(events) AS mean_events,
    max(events) AS max_events,
    avg(bytes) AS mean_bytes,
    max(bytes) AS max_bytes
FROM requests
JOIN histories ON request_id = id
GROUP BY created_day
