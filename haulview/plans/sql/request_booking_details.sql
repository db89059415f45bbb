SELECT
    request.id AS solicitud_request,
    booking.id AS reserva_booking,
    booking.date AS fecha_booking,
    booking.created_at AS fecha_reserva,
    freight_driver AS flete_conductor,
    freight_company AS flete_empresa,
    (SELECT name FROM lookups WHERE kind = 'bigcustomers' AND id = bigcustomer_id) AS cliente,
    business.description AS descripcion_negocio,
    (SELECT name FROM lookups WHERE kind = 'businesstypes' AND id = business.businesstype_id)
        AS tipo_negocio,
    config.description AS configuracion_vehiculo,
    config.capacity AS capacidad_vehiculo,
    config.maximum_weight AS capacidad_maxima,
    (SELECT name FROM lookups WHERE kind = 'cartypes' AND id = cartype_id) AS tipo_vehiculo,
    (SELECT name FROM lookups WHERE kind = 'booking_types' AND id = booking_type_id) AS tipo_booking,
    (SELECT name FROM lookups WHERE kind = 'sider_types' AND id = sider_type_id) AS tipo_sider,
    (SELECT name FROM lookups WHERE kind = 'distribution_types' AND id = distribution_type_id)
        AS tipo_distribucion
FROM requests AS request
LEFT JOIN bookings AS booking ON booking.id = request.booking_id
LEFT JOIN lookups AS business ON business.kind = 'businesses' AND business.id = booking.business_id
LEFT JOIN lookups AS config ON config.kind = 'carconfigs' AND config.id = booking.carconfig_id
