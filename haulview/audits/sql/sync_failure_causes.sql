WITH runs AS (
    SELECT
        *,
        lead(success) OVER by_start AS next_succeeds,
        min(started_at) FILTER (success) OVER (
            by_start ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS recovered_at
    FROM (SELECT DISTINCT * FROM sync_runs)
    WINDOW by_start AS (PARTITION BY target_name ORDER BY started_at)
)
SELECT
    CASE WHEN success IS NULL THEN 'killed' ELSE 'failed' END AS ending,
    CASE
        WHEN rows_read IS NULL THEN 'extract' WHEN inserted IS NULL THEN 'upsert' ELSE 'soft_delete'
    END AS stage,
    error_text,
    count(*) AS runs,
    count(DISTINCT target_name) AS targets,
    min(started_at) AS first_at,
    max(started_at) AS last_at,
    count(*) FILTER (next_succeeds) AS recovered_next_run,
    count(*) FILTER (recovered_at IS NULL) AS unrecovered,
    avg(epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS mean_recovery_seconds
FROM runs
WHERE success IS NOT TRUE
GROUP BY ALL
