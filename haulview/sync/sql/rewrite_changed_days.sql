WITH extract AS (
    SELECT * FROM requests
    WHERE created_at >= TIMESTAMP '2026-01-08 12:00' AND created_at < TIMESTAMP '2026-01-15 12:00'
),
earlier AS (
    SELECT * EXCLUDE (surrogate_id, deleted_at, synced_at), deleted_at IS NULL AS live
    FROM stored_requests
),
later AS (
    SELECT *, true AS live FROM extract
    UNION ALL
    SELECT * REPLACE (live AND (
        EXISTS (SELECT 1 FROM extract)
        AND created_at >= TIMESTAMP '2026-01-08 12:00' AND created_at < TIMESTAMP '2026-01-15 12:00'
    ) IS NOT TRUE AS live)
    FROM earlier
    WHERE id NOT IN (SELECT id FROM extract)
),
states AS (
    SELECT * EXCLUDE (side), bool_or(side = 'before') AS was, bool_or(side = 'after') AS is_now
    FROM (SELECT *, 'before' AS side FROM earlier UNION ALL SELECT *, 'after' FROM later)
    GROUP BY ALL
)
SELECT
    created_at::DATE AS created_day,
    count(*) FILTER (was) AS rows_before,
    count(*) FILTER (is_now) AS rows_after,
    count(*) FILTER (is_now AND live) AS live_after,
    bool_or(was <> is_now) AS rewritten
FROM states
GROUP BY created_day
