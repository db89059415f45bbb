WITH shippers AS (
    SELECT *, name || concat(' ', lastname) AS full_name FROM registry WHERE kind = 'loadgenerators'
)
SELECT
    request.id AS solicitud_request,
    full_name AS generador_carga,
    (SELECT name FROM lookups WHERE kind = 'doctypes' AND id = shipper.doctype_id)
        AS tipo_identificacion,
    document AS documento,
    checkdigit AS digito_verificacion,
    address AS direccion_generador,
    phone AS telefono_generador,
    mobile AS movil_generador,
    (SELECT name FROM lookups WHERE kind = 'cities' AND id = shipper.city_id) AS ciudad_generador,
    (SELECT name FROM lookups WHERE kind = 'departments' AND id = shipper.department_id)
        AS departamento_generador,
    (
        SELECT payer.full_name
        FROM bookings JOIN shippers AS payer ON payer.id = bookings.paga_id
        WHERE bookings.id = request.booking_id
    ) AS cliente_paga
FROM requests AS request
LEFT JOIN shippers AS shipper ON shipper.id = request.loadgenerator_id
