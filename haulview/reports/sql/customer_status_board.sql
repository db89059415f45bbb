WITH cells AS (
    SELECT
        bigcustomer_id,
        requeststatus_id,
        count(*) AS request_count,
        count(*) - count(vehicle_id) AS without_vehicle,
        coalesce(sum(freight), 0)::BIGINT AS total_freight,
        min(stored.created_at) AS oldest_created_at
    FROM stored_requests AS stored
    LEFT JOIN bookings ON bookings.id = booking_id
    WHERE deleted_at IS NULL
    GROUP BY bigcustomer_id, requeststatus_id
)
SELECT
    bigcustomer_id,
    requeststatus_id,
    (SELECT name FROM lookups WHERE kind = 'bigcustomers' AND id = bigcustomer_id) AS customer_name,
    (SELECT name FROM lookups WHERE kind = 'requeststatuses' AND id = requeststatus_id) AS status_name,
    * EXCLUDE (bigcustomer_id, requeststatus_id),
    request_count / sum(request_count) OVER (PARTITION BY bigcustomer_id) AS customer_share
FROM cells
