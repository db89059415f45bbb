-- Byte-pair encoding of many words at once. A row is one token of a word, with the token that
-- follows it. Each step contracts the leftmost pair of least rank in every word; a word in which
-- no pair is in the merge table is done. A merged token's id is its rank.
WITH RECURSIVE steps(word, place, token, follower, done) AS (
    SELECT word, place, token, follower, false FROM single_bytes
    UNION ALL (
        WITH pending AS (SELECT * FROM steps WHERE NOT done),
        least_pairs AS (
            SELECT word, min((merged::BIGINT << 32) | place) AS pair
            FROM pending JOIN merges USING (token, follower)
            GROUP BY word
        ),
        chosen AS (
            SELECT word, (pair >> 32)::INTEGER AS merged, (pair & 4294967295)::INTEGER AS joint
            FROM least_pairs
        )
        SELECT
            word,
            CASE WHEN place > joint THEN place - 1 ELSE place END,
            CASE WHEN place = joint + 1 THEN merged ELSE token END,
            CASE WHEN place = joint - 1 THEN merged ELSE follower END,
            joint IS NULL
        FROM pending LEFT JOIN chosen USING (word)
        WHERE place IS DISTINCT FROM joint
    )
)
SELECT word, token FROM steps WHERE done ORDER BY word, place
