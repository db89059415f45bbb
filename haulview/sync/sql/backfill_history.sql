SELECT
    request.id AS solicitud_request,
    time_bucket(INTERVAL 7 DAY, request.created_at, TIMESTAMP '2025-12-01') AS slice_start,
    request.created_at AS fecha_solicitud,
    (SELECT name FROM lookups WHERE kind = 'requeststatuses' AND id = request.requeststatus_id)
        AS estado_solicitud,
    (SELECT name FROM lookups WHERE kind = 'bigcustomers' AND id = bigcustomer_id) AS cliente,
    (
        SELECT string_agg(name, ' -> ' ORDER BY event.created_at, event.id)
        FROM status_events AS event
        JOIN lookups ON kind = 'requeststatuses' AND lookups.id = event.requeststatus_id
        WHERE event.request_id = request.id
    ) AS novedad,
    nullif((SELECT count(*) FROM comply_destinations WHERE request_id = request.id), 0)
        AS cumplidos_total,
    NULL::TIMESTAMP AS deleted_at
FROM requests AS request
LEFT JOIN bookings AS booking ON booking.id = request.booking_id
WHERE request.created_at >= TIMESTAMP '2025-12-01'
    AND request.created_at < TIMESTAMP '2026-01-15 12:00'
