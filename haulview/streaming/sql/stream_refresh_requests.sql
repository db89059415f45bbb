SELECT
    request.id AS solicitud_request,
    count(*) AS event_count,
    string_agg(status.name, ' -> ' ORDER BY event.created_at, event.id) AS novedad,
    last(status.name ORDER BY event.created_at, event.id) FILTER (status.id IS NOT NULL)
        AS ultimo_estado_novedad,
    max(event.created_at) FILTER (status.id IS NOT NULL) AS fecha_novedad,
    max(event.created_at) FILTER (event.requeststatus_id = 7) AS fecha_fin_cargue,
    customer.name AS cliente
FROM requests AS request
JOIN status_events AS event ON event.request_id = request.id
LEFT JOIN lookups AS status ON status.kind = 'requeststatuses' AND status.id = event.requeststatus_id
LEFT JOIN bookings ON bookings.id = request.booking_id
LEFT JOIN lookups AS customer ON customer.kind = 'bigcustomers' AND customer.id = bigcustomer_id
WHERE request.created_at >= TIMESTAMP '2026-01-08 12:00'
    AND request.created_at < TIMESTAMP '2026-01-15 12:00'
GROUP BY request.id, customer.name
