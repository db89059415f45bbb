WITH extract AS (
    SELECT * FROM requests
    WHERE created_at >= TIMESTAMP '2026-01-08 12:00' AND created_at < TIMESTAMP '2026-01-15 12:00'
),
unchanged AS (
    SELECT * FROM extract
    INTERSECT SELECT * EXCLUDE (surrogate_id, deleted_at, synced_at) FROM stored_requests
)
SELECT id, CASE
    WHEN stored.id IS NULL THEN 'inserted'
    WHEN extract.id IS NOT NULL AND deleted_at IS NOT NULL THEN 'resurrected'
    WHEN extract.id IN (SELECT id FROM unchanged) THEN 'skipped'
    WHEN extract.id IS NOT NULL THEN 'updated'
    WHEN deleted_at IS NULL AND EXISTS (SELECT 1 FROM extract)
        AND stored.created_at >= TIMESTAMP '2026-01-08 12:00'
        AND stored.created_at < TIMESTAMP '2026-01-15 12:00' THEN 'obsolete'
    ELSE 'untouched'
END AS outcome
FROM extract
FULL JOIN stored_requests AS stored USING (id)
