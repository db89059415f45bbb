WITH statuses AS (SELECT id, name FROM lookups WHERE kind = 'requeststatuses'),
numbered AS (
    SELECT
        request_id,
        id,
        row_number() OVER (PARTITION BY request_id ORDER BY created_at, id) AS place,
        {
            'evento_id': id,
            'fecha_hora': strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'),
            'estado_anterior': (SELECT name FROM statuses WHERE id = requeststatatusold_id),
            'estado_actual': (SELECT name FROM statuses WHERE id = requeststatus_id),
            'comentario': comment
        } AS element
    FROM status_events
    WHERE request_id IS NOT NULL
)
SELECT
    request_id,
    (place + 999) // 1000 AS page,
    count(*) AS event_count,
    arg_min(id, place) AS first_event_id,
    arg_max(id, place) AS last_event_id,
    to_json(list(element ORDER BY place))::VARCHAR AS eventos_detalle
FROM numbered
GROUP BY request_id, page
