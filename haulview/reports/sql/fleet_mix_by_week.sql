WITH trips AS (
    SELECT
        date_trunc('week', created_at)::DATE AS week_start,
        CASE
            WHEN is_owner IS TRUE THEN 'Propio'
            WHEN is_owner IS FALSE AND is_affiliate = 1 THEN 'Afiliado'
            ELSE 'Tercero'
        END AS affiliation,
        vehicle_id,
        vehicle.id AS registered_id,
        load_weight
    FROM requests
    LEFT JOIN registry AS vehicle ON kind = 'vehicles' AND vehicle.id = vehicle_id
    WHERE requeststatus_id IS DISTINCT FROM 15
)
SELECT
    week_start,
    affiliation,
    count(*) AS request_count,
    count(DISTINCT vehicle_id) AS vehicle_count,
    count(*) - count(registered_id) AS without_vehicle,
    coalesce(sum(load_weight), 0)::BIGINT AS total_weight,
    count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS week_share
FROM trips
GROUP BY week_start, affiliation
