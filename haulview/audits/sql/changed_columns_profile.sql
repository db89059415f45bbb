WITH polls AS (SELECT DISTINCT id, polled_at, to_json(request_polls) AS is_now FROM request_polls),
pairs AS (
    SELECT is_now, lag(is_now) OVER (PARTITION BY id ORDER BY polled_at) AS was
    FROM polls
    QUALIFY was IS NOT NULL
),
cells AS (SELECT unnest(json_keys(is_now)) AS column_name, * FROM pairs),
changed AS (
    SELECT
        column_name,
        (was ->> column_name) IS NULL AS is_filled,
        (is_now ->> column_name) IS NULL AS is_cleared,
        (was ->> 'updated_at') IS NOT DISTINCT FROM (is_now ->> 'updated_at') AS is_silent
    FROM cells
    WHERE (was ->> column_name) IS DISTINCT FROM (is_now ->> column_name)
)
SELECT
    column_name,
    count(is_silent) AS changes,
    count(*) FILTER (is_filled) AS filled,
    count(*) FILTER (is_cleared) AS cleared,
    count(*) FILTER (is_silent) AS silent
FROM (DESCRIBE SELECT * EXCLUDE (id, polled_at) FROM request_polls)
LEFT JOIN changed USING (column_name)
GROUP BY column_name
