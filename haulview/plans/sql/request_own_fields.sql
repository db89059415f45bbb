SELECT
    id AS solicitud_request,
    created_at AS fecha_solicitud,
    updated_at AS actualizacion_solicitud,
    name_receives AS quien_recibe,
    phone_receives AS telefono_recibe,
    another_receives AS otro_recibe,
    loading_date AS fecha_carga_solicitud,
    freight AS flete,
    value_pay_to_driver::DECIMAL(38, 6) AS valor_pago,
    load_weight AS peso,
    load_units AS unidades,
    ingresoid_remesa AS rndc_remesa,
    ingresoid_manifest AS rndc_manifiesto,
    seguridadqr_manifest AS seguridad_qr,
    sinister AS siniestrado,
    exclusive_fleet AS flete_exclusivo,
    seconds_to_destiny AS segundos_destino,
    has_auction AS tiene_auction,
    operation_type AS tipo_operacion,
    standby,
    load_id,
    trip_id,
    (SELECT name FROM lookups WHERE kind = 'requeststatuses' AND id = request.requeststatus_id)
        AS estado_solicitud,
    (SELECT description FROM lookups WHERE kind = 'requeststatuses' AND id = request.requeststatus_id)
        AS descripcion_estado,
    (SELECT name FROM lookups WHERE kind = 'transport_companies' AND id = request.transport_company_id)
        AS empresa_despacha
FROM requests AS request
WHERE created_at >= TIMESTAMP '2026-01-08 12:00' AND created_at < TIMESTAMP '2026-01-15 12:00'
