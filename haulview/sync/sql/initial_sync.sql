-- All columns but the surrogate id and the fingerprint.
SELECT
    request.id AS solicitud_request,
    request.created_at AS fecha_solicitud,
    (SELECT name FROM lookups WHERE kind = 'requeststatuses' AND id = requeststatus_id)
        AS estado_solicitud,
    (SELECT name FROM lookups WHERE kind = 'bigcustomers' AND id = bigcustomer_id) AS cliente,
    (SELECT placa FROM registry WHERE kind = 'vehicles' AND id = vehicle_id) AS placa_vehiculo,
    (
        SELECT arg_max(consecutive_manifest, id)
        FROM consecutive_ministries
        WHERE request_id = request.id AND consecutive_manifest IS NOT NULL
    ) AS manifiesto,
    nullif((SELECT count(*) FROM comply_destinations WHERE request_id = request.id), 0)
        AS cumplidos_total,
    TIMESTAMP '2026-01-15 12:00' AS sincronizado_at,
    NULL::TIMESTAMP AS deleted_at
FROM requests AS request
LEFT JOIN bookings AS booking ON booking.id = request.booking_id
WHERE request.created_at >= TIMESTAMP '2026-01-08 12:00'
    AND request.created_at < TIMESTAMP '2026-01-15 12:00'
