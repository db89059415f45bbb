WITH counted AS (
    SELECT id, polled_at, vehicle_id, trailer_id, count(*) AS copies FROM request_polls GROUP BY ALL
),
plated AS (
    SELECT
        id,
        polled_at,
        copies,
        (SELECT placa FROM registry WHERE kind = 'vehicles' AND id = vehicle_id) AS placa_vehiculo,
        (SELECT placa FROM registry WHERE kind = 'trailers' AND id = trailer_id) AS placa_trailer
    FROM counted
)
SELECT
    *,
    nullif(concat_ws(
        ',',
        CASE WHEN copies > 1 THEN 'repeated_key' END,
        CASE WHEN length(placa_vehiculo) > 10 THEN 'vehicle_plate_too_long' END,
        CASE WHEN length(placa_trailer) > 10 THEN 'trailer_plate_too_long' END
    ), '') AS reasons,
    reasons IS NULL AS accepted
FROM plated
