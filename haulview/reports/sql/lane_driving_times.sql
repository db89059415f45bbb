-- The lanes that ``fastest_city_connections`` searches.
SELECT
    route.from_city_id,
    route.to_city_id,
    (sum(seconds_to_destiny) // count(*))::BIGINT AS direct_seconds
FROM requests
JOIN bookings ON bookings.id = booking_id
JOIN lookups AS offer ON offer.kind = 'businessroutes' AND offer.id = businessroute_id
JOIN lookups AS way ON way.kind = 'pathroutes' AND way.id = offer.pathroute_id
JOIN lookups AS route ON route.kind = 'routes' AND route.id = way.route_id
WHERE route.from_city_id <> route.to_city_id AND seconds_to_destiny > 0
GROUP BY route.from_city_id, route.to_city_id
