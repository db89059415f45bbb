-- Byte-pair encoding of very long words. A merge only makes pairs of higher rank, so after the
-- leftmost pair of least rank, its other occurrences are next, from left to right. Taking them all
-- in one step makes the number of steps depend on the vocabulary and not on the word's length.
WITH RECURSIVE steps(word, place, token, follower, done) AS (
    SELECT word, place, token, follower, false FROM single_bytes
    UNION ALL (
        WITH pending AS (SELECT * FROM steps WHERE NOT done),
        pairs AS (SELECT word, place, merged FROM pending JOIN merges USING (token, follower)),
        least_ranks AS (SELECT word, min(merged) AS merged FROM pairs GROUP BY word),
        occurrences AS (
            SELECT word, place, place - row_number() OVER (PARTITION BY word ORDER BY place) AS run
            FROM pairs JOIN least_ranks USING (word, merged)
        ),
        -- Occurrences overlap in a run of one token. Every other one is contracted.
        joints AS (
            SELECT word, place FROM occurrences
            QUALIFY (place - min(place) OVER (PARTITION BY word, run)) % 2 = 0
        ),
        contracted AS (
            SELECT
                p.word,
                p.place,
                CASE WHEN j.place IS NULL THEN p.token ELSE r.merged END AS token,
                r.merged IS NULL AS done
            FROM pending p
            LEFT JOIN least_ranks r ON r.word = p.word
            LEFT JOIN joints j ON j.word = p.word AND j.place = p.place
            ANTI JOIN joints absorbing ON absorbing.word = p.word AND absorbing.place + 1 = p.place
        )
        SELECT word, (row_number() OVER along)::INTEGER, token, lead(token) OVER along, done
        FROM contracted
        WINDOW along AS (PARTITION BY word ORDER BY place)
    )
)
SELECT word, token FROM steps WHERE done ORDER BY word, place
