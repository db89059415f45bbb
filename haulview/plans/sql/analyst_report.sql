SELECT
    row_number() OVER (ORDER BY request.created_at DESC, request.id DESC) AS report_rank,
    request.id AS solicitud_request,
    request.created_at AS fecha_solicitud,
    (SELECT name FROM lookups WHERE kind = 'requeststatuses' AND id = request.requeststatus_id)
        AS estado_solicitud,
    (SELECT name FROM lookups WHERE kind = 'bigcustomers' AND id = bigcustomer_id) AS cliente,
    (SELECT placa FROM registry WHERE kind = 'vehicles' AND id = vehicle_id) AS placa_vehiculo,
    (SELECT name FROM lookups WHERE kind = 'pathroutes' AND id = offer.pathroute_id) AS ruta,
    (
        SELECT string_agg(name, ' -> ' ORDER BY event.created_at, event.id)
        FROM status_events AS event
        JOIN lookups ON kind = 'requeststatuses' AND lookups.id = event.requeststatus_id
        WHERE event.request_id = request.id
    ) AS novedad
FROM requests AS request
LEFT JOIN bookings AS booking ON booking.id = request.booking_id
LEFT JOIN lookups AS offer ON offer.kind = 'businessroutes' AND offer.id = booking.businessroute_id
WHERE request.created_at >= TIMESTAMP '2026-01-08 12:00'
