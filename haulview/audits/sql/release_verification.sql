WITH source AS (
    SELECT id FROM requests
    WHERE created_at >= TIMESTAMP '2026-01-08 12:00' AND created_at < TIMESTAMP '2026-01-15 12:00'
),
live AS (
    SELECT id FROM stored_requests
    WHERE deleted_at IS NULL
        AND created_at >= TIMESTAMP '2026-01-08 12:00' AND created_at < TIMESTAMP '2026-01-15 12:00'
),
figures AS (
    SELECT
        (SELECT count(*) FROM source) AS source_rows,
        (SELECT count(*) FROM live) AS live_rows,
        (SELECT count(*) FROM live) - (SELECT count(*) FROM source) AS difference,
        (SELECT count(*) FROM (FROM source EXCEPT FROM live)) AS missing_ids,
        (SELECT count(*) FROM (FROM live EXCEPT FROM source)) AS extra_ids,
        (SELECT count(*) FROM (SELECT id FROM stored_requests GROUP BY id HAVING count(*) > 1))
            AS repeated_ids,
        (SELECT max(synced_at) FROM stored_requests) AS last_synced_at
)
SELECT
    *,
    epoch(TIMESTAMP '2026-01-15 12:00' - last_synced_at) AS lag_seconds,
    (abs(difference) <= 5 AND repeated_ids = 0 AND lag_seconds <= 1200) IS TRUE AS passed
FROM figures
