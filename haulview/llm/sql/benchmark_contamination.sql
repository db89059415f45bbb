WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
placed AS (
    SELECT is_item, id, len(words) AS total, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
),
ahead AS (
    SELECT *, list(word) OVER ten AS next_words
    FROM placed
    WINDOW ten AS (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
wanted AS (
    SELECT id AS item_id, next_words AS passage, len(next_words) AS width
    FROM ahead WHERE is_item AND (place = 0 OR place + 10 <= total)
),
offered AS (
    SELECT id AS doc_id, place, next_words[1:width] AS passage
    FROM ahead JOIN (SELECT DISTINCT width FROM wanted) ON place + width <= total
    WHERE NOT is_item
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
    FROM offered JOIN wanted USING (passage)
)
SELECT
    id AS doc_id,
    len(any_value(words)) AS n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM split LEFT JOIN hits ON doc_id = id
WHERE NOT is_item
GROUP BY id
