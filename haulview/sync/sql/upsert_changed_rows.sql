WITH written AS (
    SELECT * FROM requests
    WHERE created_at >= TIMESTAMP '2026-01-08 12:00' AND created_at < TIMESTAMP '2026-01-15 12:00'
    EXCEPT
    SELECT * EXCLUDE (surrogate_id, deleted_at, synced_at) FROM stored_requests
    WHERE deleted_at IS NULL
)
SELECT *, NULL::TIMESTAMP AS deleted_at, TIMESTAMP '2026-01-15 12:00' AS synced_at FROM written
UNION ALL
SELECT * EXCLUDE (surrogate_id) FROM stored_requests WHERE id NOT IN (SELECT id FROM written)
