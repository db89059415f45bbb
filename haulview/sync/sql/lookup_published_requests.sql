SELECT
    id,
    CASE WHEN stored.id IS NULL THEN 'missing' WHEN deleted_at IS NULL THEN 'live' ELSE 'deleted' END
        AS state,
    created_at,
    requeststatus_id,
    freight,
    synced_at
FROM (
    SELECT DISTINCT request_id AS id
    FROM liquidations
    WHERE date_annulled IS NOT NULL AND request_id IS NOT NULL
)
LEFT JOIN stored_requests AS stored USING (id)
