SELECT
    request.id AS solicitud_request,
    string_agg(code.value, ', ' ORDER BY product.id) AS productos,
    string_agg(product.description, ', ' ORDER BY product.id) AS productos_descripcion
FROM requests AS request
LEFT JOIN bookings AS booking ON booking.id = request.booking_id
LEFT JOIN lookups AS product
    ON product.kind = 'businessproducts' AND product.status
    AND product.business_id = booking.business_id
LEFT JOIN lookups AS code ON code.kind = 'productcodes' AND code.id = product.productcode_id
GROUP BY request.id
