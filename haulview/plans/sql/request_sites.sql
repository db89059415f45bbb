WITH sites AS (
    SELECT
        booking_id,
        list(DISTINCT name) FILTER (load_address) AS loading,
        list(DISTINCT name) FILTER (unload_address) AS unloading
    FROM booking_addresses
    JOIN lookups ON kind = 'addresses' AND lookups.id = address_id AND name IS NOT NULL
    WHERE booking_id IN (SELECT id FROM bookings)
    GROUP BY booking_id
)
SELECT
    id AS solicitud_request,
    list_aggregate(list_sort(loading), 'string_agg', ', ') AS planta_origen,
    list_aggregate(list_sort(unloading), 'string_agg', ', ') AS planta_destino
FROM requests
LEFT JOIN sites USING (booking_id)
