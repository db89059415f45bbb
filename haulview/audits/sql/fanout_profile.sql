WITH children (relation, id) AS (
    SELECT 'status_events', request_id FROM status_events
    UNION ALL SELECT 'consecutive_ministries', request_id FROM consecutive_ministries
    UNION ALL SELECT 'comply_destinations', request_id FROM comply_destinations
    UNION ALL SELECT 'liquidations', request_id FROM liquidations
    UNION ALL SELECT 'requests', booking_id FROM requests
    UNION ALL SELECT 'booking_addresses', booking_id FROM booking_addresses
    UNION ALL SELECT 'load_sites', booking_id FROM booking_addresses WHERE load_address
    UNION ALL SELECT 'unload_sites', booking_id FROM booking_addresses WHERE unload_address
),
relations (name, parent_table) AS (
    VALUES
        ('status_events', 'requests'), ('consecutive_ministries', 'requests'),
        ('comply_destinations', 'requests'), ('liquidations', 'requests'),
        ('requests', 'bookings'), ('booking_addresses', 'bookings'),
        ('load_sites', 'bookings'), ('unload_sites', 'bookings')
),
parent_rows (parent_table, id) AS (
    SELECT 'requests', id FROM requests UNION ALL SELECT 'bookings', id FROM bookings
),
sizes AS (
    SELECT name, (SELECT count(*) FROM children WHERE relation = name AND id = parent_rows.id) AS n
    FROM relations JOIN parent_rows USING (parent_table)
)
SELECT
    name AS relation,
    count(n) AS parents,
    count(*) FILTER (n = 0) AS childless,
    count(*) FILTER (n > 1) AS with_several,
    coalesce(sum(n), 0)::BIGINT AS children,
    (SELECT count(*) FROM children WHERE relation = name) - coalesce(sum(n), 0)::BIGINT AS orphans,
    avg(n) AS mean_children,
    max(n) AS max_children
FROM relations
LEFT JOIN sizes USING (name)
GROUP BY name
