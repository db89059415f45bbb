WITH gone AS (
    SELECT id FROM stored_requests
    WHERE deleted_at IS NULL
        AND created_at >= TIMESTAMP '2026-01-08 12:00' AND created_at < TIMESTAMP '2026-01-15 12:00'
    EXCEPT
    SELECT id FROM requests
    WHERE created_at >= TIMESTAMP '2026-01-08 12:00' AND created_at < TIMESTAMP '2026-01-15 12:00'
)
SELECT
    id,
    created_at,
    if(gone.id IS NULL, deleted_at, TIMESTAMP '2026-01-15 12:00') AS deleted_at,
    synced_at,
    gone.id IS NOT NULL AS newly_deleted
FROM stored_requests
LEFT JOIN gone USING (id)
