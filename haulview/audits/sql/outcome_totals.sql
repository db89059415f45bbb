WITH hourly AS (
    SELECT
        target_name,
        date_trunc('hour', started_at) AS hour_start,
        coalesce(sum(inserted), 0)::BIGINT AS inserted,
        coalesce(sum(updated), 0)::BIGINT AS updated,
        coalesce(sum(skipped), 0)::BIGINT AS skipped
    FROM (SELECT DISTINCT * FROM sync_runs WHERE success)
    GROUP BY target_name, hour_start
)
SELECT
    *,
    sum(row_count) OVER (PARTITION BY target_name, outcome ORDER BY hour_start)::BIGINT
        AS cumulative_rows
FROM hourly UNPIVOT (row_count FOR outcome IN (inserted, updated, skipped))
