-- The target that ``sync_polls`` leaves behind.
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
writes AS (
    SELECT id, polled_at
    FROM fates
    WINDOW earlier AS (PARTITION BY id ORDER BY polled_at)
    QUALIFY lag(deleted_at) OVER earlier IS NOT NULL
        OR lag(content) OVER earlier IS DISTINCT FROM content
)
SELECT
    unnest(content),
    deleted_at,
    (SELECT max(polled_at) FROM writes WHERE writes.id = fates.id) AS synced_at
FROM fates
WHERE seen_next = 'infinity'
