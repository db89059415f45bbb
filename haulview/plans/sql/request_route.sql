SELECT
    request.id AS solicitud_request,
    way.name AS ruta,
    (SELECT name FROM lookups WHERE kind = 'cities' AND id = route.from_city_id) AS origen,
    (SELECT name FROM lookups WHERE kind = 'cities' AND id = route.to_city_id) AS destino
FROM requests AS request
LEFT JOIN bookings AS booking ON booking.id = request.booking_id
LEFT JOIN lookups AS offer ON offer.kind = 'businessroutes' AND offer.id = booking.businessroute_id
LEFT JOIN lookups AS way ON way.kind = 'pathroutes' AND way.id = offer.pathroute_id
LEFT JOIN lookups AS route ON route.kind = 'routes' AND route.id = way.route_id
