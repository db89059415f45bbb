SELECT
    request.id AS solicitud_request,
    vehicle.placa AS placa_vehiculo,
    (SELECT name FROM lookups WHERE kind = 'carmarks' AND id = vehicle.carmark_id) AS marca_vehiculo,
    (SELECT value FROM lookups WHERE kind = 'carlines' AND id = vehicle.carline_id) AS modelo,
    (SELECT name FROM lookups WHERE kind = 'carcolors' AND id = vehicle.carcolor_id) AS color_vehiculo,
    (SELECT name FROM lookups WHERE kind = 'cartypes' AND id = vehicle.cartype_id) AS tipo_carroceria,
    CASE
        WHEN vehicle.is_owner IS TRUE THEN 'Propio'
        WHEN vehicle.is_owner IS FALSE AND vehicle.is_affiliate = 1 THEN 'Afiliado'
        ELSE 'Tercero'
    END AS afiliacion_vehiculo,
    trailer.placa AS placa_trailer,
    (SELECT name FROM lookups WHERE kind = 'cartypes' AND id = trailer.cartype_id) AS tipo_trailer,
    (SELECT name FROM lookups WHERE kind = 'trailermarks' AND id = trailer.trailermark_id)
        AS marca_trailer,
    (SELECT name FROM lookups WHERE kind = 'carcolors' AND id = trailer.carcolor_id) AS color_trailer,
    trailer.empty_weight AS peso_vacio,
    trailer.model AS modelo_trailer,
    trailer.num_axes AS numero_ejes
FROM requests AS request
LEFT JOIN registry AS vehicle ON vehicle.kind = 'vehicles' AND vehicle.id = request.vehicle_id
LEFT JOIN registry AS trailer ON trailer.kind = 'trailers' AND trailer.id = request.trailer_id
