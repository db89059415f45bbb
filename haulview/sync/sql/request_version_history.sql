WITH polls AS (
    SELECT DISTINCT id, polled_at, struct_pack(*COLUMNS(* EXCLUDE (polled_at))) AS content
    FROM request_polls
),
starts AS (
    SELECT * FROM polls
    QUALIFY lag(content) OVER (PARTITION BY id ORDER BY polled_at) IS DISTINCT FROM content
),
versions AS (
    SELECT
        id,
        row_number() OVER successive AS version_number,
        polled_at AS valid_from,
        lead(polled_at) OVER successive AS valid_to,
        content
    FROM starts
    WINDOW successive AS (PARTITION BY id ORDER BY polled_at)
)
SELECT
    * EXCLUDE (content),
    (
        SELECT count(*)
        FROM polls
        WHERE id = versions.id AND polled_at >= valid_from
            AND polled_at < coalesce(valid_to, 'infinity')
    ) AS polls,
    content.requeststatus_id,
    content.driver_id,
    content.freight,
    content.updated_at
FROM versions
