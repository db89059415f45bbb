WITH durations AS (
    SELECT route.from_city_id, route.to_city_id, epoch(
        (
            SELECT max(date_comply) FROM comply_destinations
            WHERE request_id = request.id AND accomplished AND NOT annulled
        ) - (
            SELECT max(created_at) FROM status_events
            WHERE request_id = request.id AND requeststatus_id = 7
        )
    ) / 3600 AS hours
    FROM requests AS request
    LEFT JOIN bookings ON bookings.id = booking_id
    LEFT JOIN lookups AS offer ON offer.kind = 'businessroutes' AND offer.id = businessroute_id
    LEFT JOIN lookups AS way ON way.kind = 'pathroutes' AND way.id = offer.pathroute_id
    LEFT JOIN lookups AS route ON route.kind = 'routes' AND route.id = way.route_id
)
SELECT
    from_city_id,
    to_city_id,
    (SELECT name FROM lookups WHERE kind = 'cities' AND id = durations.from_city_id) AS origin,
    (SELECT name FROM lookups WHERE kind = 'cities' AND id = durations.to_city_id) AS destination,
    count(*) AS trips,
    avg(hours) AS mean_hours,
    quantile_cont(hours, 0.5) AS median_hours,
    quantile_cont(hours, 0.9) AS p90_hours
FROM durations
WHERE hours >= 0
GROUP BY from_city_id, to_city_id
