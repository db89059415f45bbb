WITH trips AS (
    SELECT
        request_id,
        vehicle_id,
        min(event.created_at) FILTER (event.requeststatus_id = 10) AS started_at,
        max(event.created_at) FILTER (event.requeststatus_id = 13) AS ended_at
    FROM requests
    JOIN status_events AS event ON request_id = requests.id
    GROUP BY request_id, vehicle_id
    HAVING started_at < ended_at
)
SELECT trip.*, count(*) AS overlap_count
FROM trips AS trip
JOIN trips AS other
    ON other.vehicle_id = trip.vehicle_id AND other.request_id <> trip.request_id
    AND other.started_at < trip.ended_at AND trip.started_at < other.ended_at
GROUP BY ALL
