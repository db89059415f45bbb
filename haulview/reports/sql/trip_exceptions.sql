SELECT request.id AS request_id, 'overweight' AS finding
FROM requests AS request
JOIN bookings ON bookings.id = booking_id
JOIN lookups ON kind = 'carconfigs' AND lookups.id = carconfig_id
WHERE load_weight > capacity
UNION ALL
SELECT request.id, 'expired_papers'
FROM requests AS request
JOIN registry ON kind = 'people' AND registry.id = driver_id
WHERE due_date < created_at::DATE
UNION ALL
SELECT id, 'no_manifest'
FROM requests AS request
WHERE EXISTS (SELECT 1 FROM status_events WHERE request_id = request.id AND requeststatus_id = 10)
    AND NOT EXISTS (
        SELECT 1 FROM consecutive_ministries
        WHERE request_id = request.id AND consecutive_manifest IS NOT NULL
    )
UNION ALL
SELECT id, 'paid_undelivered'
FROM requests AS request
WHERE (
        SELECT last(was_paid ORDER BY id) FROM liquidations
        WHERE request_id = request.id AND date_annulled IS NULL
    )
    AND NOT EXISTS (
        SELECT 1 FROM comply_destinations
        WHERE request_id = request.id AND accomplished AND NOT annulled
    )
