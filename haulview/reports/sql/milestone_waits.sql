-- The sorted waits whose quantiles ``approx_milestone_quantiles`` estimates.
WITH waits AS (
    SELECT
        date_trunc('week', request.created_at)::DATE AS week_start,
        event.requeststatus_id,
        epoch_us(min(event.created_at) - request.created_at) / 1e6 AS seconds
    FROM requests AS request
    JOIN status_events AS event ON event.request_id = request.id
    WHERE event.requeststatus_id IS NOT NULL
    GROUP BY request.id, request.created_at, event.requeststatus_id
)
SELECT week_start, requeststatus_id, list(seconds ORDER BY seconds) AS waits
FROM waits
GROUP BY week_start, requeststatus_id
