WITH ages AS (
    SELECT request_id, event.created_at - request.created_at AS age
    FROM status_events AS event
    JOIN requests AS request ON request.id = request_id
)
SELECT
    window_days,
    (SELECT count(*) FROM ages WHERE age > to_days(window_days)) AS missed_events,
    (SELECT count(DISTINCT request_id) FROM ages WHERE age > to_days(window_days)) AS affected_requests,
    (SELECT avg((age > to_days(window_days))::INTEGER) FROM ages) AS missed_share,
    (
        SELECT count(*)
        FROM requests
        WHERE created_at >= TIMESTAMP '2026-01-15 12:00' - to_days(window_days)
            AND created_at < TIMESTAMP '2026-01-15 12:00'
    ) AS window_requests
FROM (SELECT unnest([1, 3, 7, 14, 30]) AS window_days)
