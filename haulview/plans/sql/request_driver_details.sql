SELECT
    request.id AS solicitud_request,
    (SELECT name FROM lookups WHERE kind = 'doctypes' AND id = person.doctype_id)
        AS tipo_documento_conductor,
    document AS documento_conductor,
    name || concat(' ', secondname) AS nombre_conductor,
    lastname || concat(' ', lastname2) AS apellido_conductor,
    address AS direccion_conductor,
    (SELECT name FROM lookups WHERE kind = 'cities' AND id = person.city_id) AS ciudad_conductor,
    (SELECT name FROM lookups WHERE kind = 'departments' AND id = person.department_id)
        AS dpto_conductor,
    phone AS telefono_conductor,
    email AS correo_conductor,
    emergency_contact_name AS contacto_emergencia,
    emergency_contact_phone AS telefono_emergencia,
    emergency_contact_address AS direccion_emergencia,
    expedition_date AS fecha_expedicion,
    due_date AS fecha_vigencia,
    referencephone1 AS movil_referencia1,
    referencephone2 AS movil_referencia2,
    referencephone3 AS movil_referencia3
FROM requests AS request
LEFT JOIN registry AS person ON person.kind = 'people' AND person.id = request.driver_id
