-- All columns but surrogate_id, whose new values are the job's own choice.
WITH sites AS (
    SELECT
        b.id AS booking_id,
        string_agg(DISTINCT a.name, ', ' ORDER BY a.name) FILTER (s.load_address) AS planta_origen,
        string_agg(DISTINCT a.name, ', ' ORDER BY a.name) FILTER (s.unload_address) AS planta_destino
    FROM bookings b
    JOIN booking_addresses s ON s.booking_id = b.id
    JOIN lookups a ON a.kind = 'addresses' AND a.id = s.address_id
    GROUP BY b.id
),
extracted AS (
    SELECT * FROM requests WHERE created_at >= '2026-01-08 12:00' AND created_at < '2026-01-15 12:00'
),
written AS (
    SELECT * FROM extracted
    EXCEPT
    SELECT * EXCLUDE (surrogate_id, deleted_at, synced_at) FROM stored_requests
    WHERE deleted_at IS NULL
),
target AS (
    SELECT *, TIMESTAMP '2026-01-15 12:00' AS synced_at FROM written
    UNION ALL BY NAME
    SELECT * REPLACE (
        coalesce(deleted_at, CASE
            WHEN created_at >= '2026-01-08 12:00' AND created_at < '2026-01-15 12:00'
                AND EXISTS (FROM extracted) AND id NOT IN (SELECT id FROM extracted)
            THEN TIMESTAMP '2026-01-15 12:00'
        END) AS deleted_at)
    FROM stored_requests WHERE id NOT IN (SELECT id FROM written)
)
SELECT
    id, created_at, booking_id, requeststatus_id, freight, planta_origen, planta_destino,
    deleted_at, synced_at
FROM target LEFT JOIN sites USING (booking_id)
