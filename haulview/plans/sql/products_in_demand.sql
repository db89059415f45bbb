SELECT
    product.business_id,
    string_agg(code.value, ', ' ORDER BY product.id) AS productos,
    string_agg(product.description, ', ' ORDER BY product.id) AS productos_descripcion
FROM lookups AS product
LEFT JOIN lookups AS code ON code.kind = 'productcodes' AND code.id = product.productcode_id
WHERE product.kind = 'businessproducts' AND product.status AND EXISTS (
    SELECT 1
    FROM requests JOIN bookings ON bookings.id = requests.booking_id
    WHERE bookings.business_id = product.business_id
        AND requests.created_at >= TIMESTAMP '2026-01-08 12:00'
        AND requests.created_at < TIMESTAMP '2026-01-15 12:00'
)
GROUP BY product.business_id
