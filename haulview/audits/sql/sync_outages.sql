WITH successes AS (
    SELECT DISTINCT target_name, finished_at AS gap_start
    FROM sync_runs
    WHERE success AND finished_at < TIMESTAMP '2026-01-15 12:00'
),
gaps AS (
    SELECT
        *,
        lead(gap_start, 1, TIMESTAMP '2026-01-15 12:00')
            OVER (PARTITION BY target_name ORDER BY gap_start) AS gap_end
    FROM successes
)
SELECT
    *,
    epoch(gap_end - gap_start) AS gap_seconds,
    gap_end = TIMESTAMP '2026-01-15 12:00' AS ongoing,
    (
        SELECT count(DISTINCT started_at)
        FROM sync_runs
        WHERE target_name = gaps.target_name AND success IS NOT TRUE
            AND started_at >= gap_start AND started_at < gap_end
    ) AS failed_attempts
FROM gaps
WHERE gap_end > gap_start + INTERVAL 20 MINUTE
