WITH extract AS (
    SELECT * FROM requests
    WHERE created_at >= TIMESTAMP '2025-11-16 12:00' AND created_at < TIMESTAMP '2026-01-15 12:00'
),
written AS (
    SELECT * FROM extract
    EXCEPT
    SELECT * EXCLUDE (surrogate_id, deleted_at, synced_at) FROM stored_requests
    WHERE deleted_at IS NULL
),
outcomes AS (
    SELECT coalesce(extract.created_at, stored.created_at)::DATE AS created_day, deleted_at, CASE
        WHEN stored.id IS NULL THEN 'inserted'
        WHEN extract.id IN (SELECT id FROM written) THEN 'updated'
        WHEN extract.id IS NOT NULL THEN 'skipped'
        WHEN deleted_at IS NULL AND EXISTS (SELECT 1 FROM extract)
            AND stored.created_at >= TIMESTAMP '2025-11-16 12:00'
            AND stored.created_at < TIMESTAMP '2026-01-15 12:00' THEN 'obsolete'
        ELSE 'untouched'
    END AS outcome
    FROM extract
    FULL JOIN stored_requests AS stored USING (id)
)
SELECT
    created_day,
    count(*) FILTER (outcome = 'inserted') AS inserted,
    count(*) FILTER (outcome = 'updated') AS updated,
    count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome = 'obsolete') AS obsolete,
    count(*) FILTER (outcome = 'untouched') AS untouched,
    count(*) FILTER (outcome <> 'obsolete' AND (outcome <> 'untouched' OR deleted_at IS NULL))
        AS live_rows
FROM outcomes
GROUP BY created_day
