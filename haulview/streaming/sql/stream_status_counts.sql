SELECT
    time_bucket(INTERVAL 15 MINUTE, created_at) AS period_start,
    requeststatus_id,
    count(*) AS event_count,
    count(*) - count(requeststatatusold_id) AS genesis_count,
    max(created_at) AS last_event_at
FROM status_events
GROUP BY period_start, requeststatus_id
