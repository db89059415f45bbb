WITH marked AS (
    SELECT *, requeststatus_id IS DISTINCT FROM lag(requeststatus_id) OVER history AS is_step
    FROM status_events
    WHERE request_id IS NOT NULL AND requeststatus_id IS NOT NULL
    WINDOW history AS (PARTITION BY request_id ORDER BY created_at, id)
),
finished AS (
    SELECT
        string_agg(requeststatus_id::VARCHAR, '>' ORDER BY created_at, id) FILTER (is_step)
            AS status_path,
        epoch(max(created_at) - min(created_at)) AS seconds
    FROM marked
    GROUP BY request_id
    HAVING last(requeststatus_id ORDER BY created_at, id) IN (14, 15)
)
SELECT
    status_path,
    count(*) AS request_count,
    count(*) / sum(count(*)) OVER () AS share,
    rank() OVER (ORDER BY count(*) DESC) AS path_rank,
    avg(seconds) AS mean_seconds
FROM finished
GROUP BY status_path
