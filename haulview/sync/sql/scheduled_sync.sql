WITH extracted AS (
    SELECT DISTINCT id, polled_at, created_at, struct_pack(*COLUMNS(* EXCLUDE (polled_at))) AS content
    FROM request_polls
    WHERE created_at >= polled_at - INTERVAL 7 DAY AND created_at < polled_at
),
sightings AS (
    SELECT *, lead(polled_at, 1, 'infinity') OVER (PARTITION BY id ORDER BY polled_at) AS seen_next
    FROM extracted
),
-- A row is tombstoned by the first non-empty extract that should have had it and did not.
fates AS (
    SELECT *, (
        SELECT min(turn.polled_at)
        FROM (SELECT DISTINCT polled_at FROM extracted) AS turn
        WHERE turn.polled_at > sightings.polled_at AND turn.polled_at < sightings.seen_next
            AND turn.polled_at - INTERVAL 7 DAY <= sightings.created_at
    ) AS deleted_at
    FROM sightings
),
outcomes AS (
    SELECT *, CASE
        WHEN row_number() OVER earlier = 1 THEN 'inserted'
        WHEN lag(deleted_at) OVER earlier IS NOT NULL THEN 'updated'
        WHEN lag(content) OVER earlier IS DISTINCT FROM content THEN 'updated'
        ELSE 'skipped'
    END AS outcome
    FROM fates
    WINDOW earlier AS (PARTITION BY id ORDER BY polled_at)
)
SELECT
    turn AS polled_at,
    (SELECT count(*) FROM outcomes WHERE polled_at = turn) AS rows_read,
    (SELECT count(*) FROM outcomes WHERE polled_at = turn AND outcome = 'inserted') AS inserted,
    (SELECT count(*) FROM outcomes WHERE polled_at = turn AND outcome = 'updated') AS updated,
    (SELECT count(*) FROM outcomes WHERE polled_at = turn AND outcome = 'skipped') AS skipped,
    (SELECT count(*) FROM outcomes WHERE deleted_at = turn) AS obsolete,
    (SELECT count(*) FROM outcomes WHERE polled_at <= turn AND turn < coalesce(deleted_at, seen_next))
        AS live_rows
FROM (SELECT DISTINCT polled_at AS turn FROM request_polls)
