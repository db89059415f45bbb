WITH extract AS (
    SELECT
        id,
        created_at,
        count(*) OVER (PARTITION BY id) AS copies,
        (SELECT placa FROM registry WHERE kind = 'vehicles' AND id = vehicle_id) AS vehicle_plate,
        (SELECT placa FROM registry WHERE kind = 'trailers' AND id = trailer_id) AS trailer_plate
    FROM requests
    WHERE created_at >= TIMESTAMP '2026-01-08 12:00' AND created_at < TIMESTAMP '2026-01-15 12:00'
),
counts AS (
    SELECT
        count(*) AS row_count,
        count(*) FILTER (id IS NULL) AS null_key,
        count(id) FILTER (copies > 1) AS repeated_key,
        count(*) FILTER (created_at IS NULL) AS undated,
        count(*) FILTER (length(vehicle_plate) > 10) AS vehicle_plate_too_long,
        count(*) FILTER (length(trailer_plate) > 10) AS trailer_plate_too_long
    FROM extract
)
SELECT rule, violations, row_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (row_count)) INTO NAME rule VALUE violations)
