SELECT
    coalesce(source.created_at, live.created_at)::DATE AS created_day,
    count(source.id) AS source_rows,
    count(live.id) AS live_rows,
    live_rows - source_rows AS difference,
    count(*) FILTER (live.id IS NULL) AS missing_ids,
    count(*) FILTER (source.id IS NULL) AS extra_ids,
    missing_ids + extra_ids = 0 AS balanced
FROM requests AS source
FULL JOIN (SELECT * FROM stored_requests WHERE deleted_at IS NULL) AS live
    ON live.id = source.id AND live.created_at::DATE = source.created_at::DATE
GROUP BY created_day
