WITH used AS (
    SELECT *, date_trunc('month', created_at)::DATE AS month
    FROM bookings
    WHERE freight_company IS NOT NULL AND freight_driver IS NOT NULL
        AND id IN (SELECT booking_id FROM requests WHERE requeststatus_id IS DISTINCT FROM 15)
),
grains (grain, bigcustomer_id, booking_month, price, cost) AS (
    SELECT 'customer_month', bigcustomer_id, month, freight_company, freight_driver FROM used
    UNION ALL SELECT 'customer', bigcustomer_id, NULL, freight_company, freight_driver FROM used
    UNION ALL SELECT 'total', NULL, NULL, freight_company, freight_driver FROM used
)
SELECT
    grain,
    bigcustomer_id,
    booking_month,
    count(*) AS booking_count,
    sum(price) AS price,
    sum(cost) AS cost,
    sum(price - cost) AS margin,
    count(*) FILTER (cost > price) AS loss_bookings
FROM grains
GROUP BY grain, bigcustomer_id, booking_month
