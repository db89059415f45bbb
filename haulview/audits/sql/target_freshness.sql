SELECT
    transport_company_id,
    count(*) AS stored_rows,
    max(synced_at) AS last_synced_at,
    epoch(TIMESTAMP '2026-01-15 12:00' - last_synced_at) AS lag_seconds,
    lag_seconds > 1200 AS stale
FROM stored_requests
GROUP BY transport_company_id
