WITH standings AS (
    SELECT
        midnight,
        last(requeststatus_id ORDER BY created_at, id) AS requeststatus_id,
        max(created_at) AS since
    FROM generate_series(TIMESTAMP '2025-12-02', TIMESTAMP '2026-01-15', INTERVAL 1 DAY) days (midnight)
    JOIN status_events ON created_at < midnight
    WHERE requeststatus_id IS NOT NULL AND request_id IN (SELECT id FROM requests)
    GROUP BY midnight, request_id
)
SELECT
    midnight::DATE - 1 AS backlog_day,
    requeststatus_id,
    count(*) AS request_count,
    count(*) FILTER (since < midnight - INTERVAL 48 HOUR) AS idle_count
FROM standings
GROUP BY midnight, requeststatus_id
