WITH polls AS (
    SELECT DISTINCT
        id,
        polled_at,
        [UNPACK(COLUMNS(* EXCLUDE (polled_at))::VARCHAR)] AS texts,
        struct_pack(*COLUMNS(* EXCLUDE (polled_at))) AS content
    FROM request_polls
)
SELECT
    id,
    polled_at,
    md5(to_json([if(strlen(t) < 64, t, sha256(t)) FOR t IN texts])::VARCHAR) AS row_hash,
    CASE WHEN row_number() OVER earlier > 1 THEN lag(content) OVER earlier IS DISTINCT FROM content END
        AS changed
FROM polls
WINDOW earlier AS (PARTITION BY id ORDER BY polled_at)
