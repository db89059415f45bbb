WITH used AS (
    SELECT DISTINCT *, finished_at <= TIMESTAMP '2026-01-15 12:00' AS ended
    FROM sync_runs
    WHERE started_at < TIMESTAMP '2026-01-15 12:00'
)
SELECT
    target_name,
    count(*) AS runs,
    count(*) FILTER (ended AND NOT success) AS failed_runs,
    max(started_at) AS last_started_at,
    max(finished_at) FILTER (ended AND success) AS last_success_at,
    arg_max(epoch(finished_at - started_at), started_at) FILTER (ended) AS last_seconds,
    last_started_at < TIMESTAMP '2026-01-15 11:40' AS down,
    coalesce(last_success_at < TIMESTAMP '2026-01-15 11:40', true) AS stalled,
    coalesce(last_seconds > 84, false) AS slow
FROM used
GROUP BY target_name
