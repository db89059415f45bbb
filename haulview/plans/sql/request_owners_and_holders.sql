WITH people AS (
    SELECT
        id,
        document,
        checkdigit,
        name || concat(' ', secondname) AS given_names,
        lastname || concat(' ', lastname2) AS surnames,
        name || concat(' ', lastname) AS short_name
    FROM registry
    WHERE kind = 'people'
),
units AS (
    SELECT
        kind,
        id,
        (SELECT people FROM people WHERE people.id = owner_id) AS owned_by,
        (SELECT people FROM people WHERE people.id = holder_id) AS held_by
    FROM registry
)
SELECT
    request.id AS solicitud_request,
    vehicle.owned_by.document AS documento_propietario_vehiculo,
    vehicle.owned_by.checkdigit AS digito_propietario_vehiculo,
    vehicle.owned_by.given_names AS nombre_propietario_vehiculo,
    vehicle.owned_by.surnames AS apellido_propietario_vehiculo,
    vehicle.held_by.document AS documento_tenedor_vehiculo,
    vehicle.held_by.short_name AS tenedor_vehiculo,
    trailer.owned_by.document AS documento_propietario_trailer,
    trailer.owned_by.checkdigit AS digito_propietario_trailer,
    trailer.owned_by.given_names AS nombre_propietario_trailer,
    trailer.owned_by.surnames AS apellido_propietario_trailer,
    trailer.held_by.document AS documento_tenedor_trailer,
    trailer.held_by.short_name AS tenedor_trailer
FROM requests AS request
LEFT JOIN units AS vehicle ON vehicle.kind = 'vehicles' AND vehicle.id = request.vehicle_id
LEFT JOIN units AS trailer ON trailer.kind = 'trailers' AND trailer.id = request.trailer_id
