WITH pairs AS (
    SELECT
        stored.id,
        source.id IS NULL AS removed,
        to_json(stored) AS was,
        to_json(source) AS is_now,
        stored.requeststatus_id AS stored_status_id,
        source.requeststatus_id AS source_status_id,
        synced_at
    FROM stored_requests AS stored
    LEFT JOIN requests AS source ON source.id = stored.id
    WHERE deleted_at IS NULL AND stored.created_at < TIMESTAMP '2026-01-08 12:00'
),
compared AS (
    SELECT *, [name FOR name IN json_keys(is_now) IF (was ->> name) IS DISTINCT FROM (is_now ->> name)]
        AS changed
    FROM pairs
)
SELECT
    id,
    if(removed, 'removed', 'changed') AS drift,
    if(removed, NULL, array_to_string(changed, ',')) AS changed_columns,
    stored_status_id,
    source_status_id,
    synced_at
FROM compared
WHERE removed OR len(changed) > 0
