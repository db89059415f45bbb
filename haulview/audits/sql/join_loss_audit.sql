WITH links (link, target) AS (
    VALUES
        ('requests.booking_id', 'bookings'),
        ('requests.requeststatus_id', 'requeststatuses'),
        ('requests.driver_id', 'people'),
        ('requests.vehicle_id', 'vehicles'),
        ('requests.trailer_id', 'trailers'),
        ('requests.loadgenerator_id', 'loadgenerators'),
        ('requests.transport_company_id', 'transport_companies'),
        ('bookings.bigcustomer_id', 'bigcustomers'),
        ('bookings.business_id', 'businesses'),
        ('bookings.businessroute_id', 'businessroutes'),
        ('bookings.paga_id', 'loadgenerators'),
        ('status_events.request_id', 'requests'),
        ('status_events.requeststatatusold_id', 'requeststatuses'),
        ('status_events.requeststatus_id', 'requeststatuses'),
        ('booking_addresses.address_id', 'addresses')
),
ids (kind, id) AS (
    SELECT kind, id FROM lookups
    UNION ALL SELECT kind, id FROM registry
    UNION ALL SELECT 'requests', id FROM requests
    UNION ALL SELECT 'bookings', id FROM bookings
),
id_columns AS (
    SELECT 'requests' AS source, COLUMNS('_id$') FROM requests
    UNION ALL BY NAME SELECT 'bookings' AS source, COLUMNS('_id$') FROM bookings
    UNION ALL BY NAME SELECT 'status_events' AS source, COLUMNS('_id$') FROM status_events
    UNION ALL BY NAME SELECT 'booking_addresses' AS source, COLUMNS('_id$') FROM booking_addresses
),
uses AS (
    SELECT link, value, EXISTS (SELECT 1 FROM ids WHERE kind = target AND id = value) AS is_match
    FROM id_columns UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('_id$')))
    JOIN links ON link = source || '.' || name
)
SELECT
    link,
    count(is_match) AS total_rows,
    count(is_match) FILTER (value IS NULL) AS null_keys,
    count(value) FILTER (NOT is_match) AS unmatched_keys,
    (null_keys + unmatched_keys) / nullif(total_rows, 0) AS lost_share
FROM links
LEFT JOIN uses USING (link)
GROUP BY link
