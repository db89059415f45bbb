WITH dated (table_name, id, moment) AS (
    SELECT 'requests', id, created_at FROM requests
    UNION ALL SELECT 'bookings', id, created_at FROM bookings
    UNION ALL SELECT 'status_events', id, created_at FROM status_events
    UNION ALL SELECT 'comply_destinations', id, date_comply FROM comply_destinations
    UNION ALL
    SELECT 'consecutive_ministries', id, (SELECT created_at FROM requests WHERE id = request_id)
    FROM consecutive_ministries
    UNION ALL
    SELECT 'liquidations', id, (SELECT created_at FROM requests WHERE id = request_id)
    FROM liquidations
)
SELECT
    table_name,
    count(id) AS total_rows,
    count(id) FILTER (moment >= TIMESTAMP '2025-12-16 12:00' AND moment < TIMESTAMP '2026-01-15 12:00')
        AS recent_rows,
    count(id) FILTER (moment >= TIMESTAMP '2026-01-15 12:00') AS future_rows,
    count(id) FILTER (moment IS NULL) AS undated_rows,
    max(moment) AS newest_at,
    recent_rows = 0 AS inactive
FROM (
    SELECT unnest([
        'requests', 'bookings', 'status_events',
        'comply_destinations', 'consecutive_ministries', 'liquidations'
    ]) AS table_name
)
LEFT JOIN dated USING (table_name)
GROUP BY table_name
