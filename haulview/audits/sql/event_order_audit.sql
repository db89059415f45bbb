WITH judged AS (
    SELECT
        request_id,
        row_number() OVER by_time > 1
            AND lag(requeststatus_id) OVER by_time IS DISTINCT FROM requeststatatusold_id AS is_break,
        created_at < max(created_at) OVER (PARTITION BY request_id ORDER BY id) AS is_late,
        id > min(id) OVER (
            PARTITION BY request_id, requeststatatusold_id, requeststatus_id, created_at, comment
        ) AS is_repost
    FROM status_events
    WHERE request_id IS NOT NULL
    WINDOW by_time AS (PARTITION BY request_id ORDER BY created_at, id)
)
SELECT
    request_id,
    count(*) AS event_count,
    count(*) FILTER (is_break) AS chain_breaks,
    count(*) FILTER (is_late) AS late_events,
    count(*) FILTER (is_repost) AS reposts
FROM judged
GROUP BY request_id
