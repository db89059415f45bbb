WITH steps AS (
    SELECT
        requeststatus_id AS from_status_id,
        lead(requeststatus_id) OVER history AS to_status_id,
        epoch(lead(created_at) OVER history - created_at) AS seconds
    FROM status_events
    WHERE request_id IS NOT NULL AND requeststatus_id IS NOT NULL
    WINDOW history AS (PARTITION BY request_id ORDER BY created_at, id)
    QUALIFY to_status_id IS NOT NULL
)
SELECT
    from_status_id,
    to_status_id,
    count(*) AS step_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status_id) AS share,
    avg(seconds) AS mean_seconds,
    quantile_cont(seconds, 0.5) AS median_seconds,
    quantile_cont(seconds, 0.9) AS p90_seconds,
    max(seconds) AS max_seconds
FROM steps
GROUP BY from_status_id, to_status_id
