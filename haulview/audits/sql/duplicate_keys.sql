WITH held (key_name, key_value, id) AS (
    SELECT kind || '.placa', placa, id FROM registry WHERE kind IN ('vehicles', 'trailers')
    UNION ALL
    SELECT kind || '.document', document::VARCHAR, id
    FROM registry WHERE kind IN ('people', 'loadgenerators')
    UNION ALL
    SELECT 'consecutive_ministries.request_id', request_id::VARCHAR, id FROM consecutive_ministries
    UNION ALL
    SELECT 'consecutive_ministries.consecutive_manifest', consecutive_manifest::VARCHAR, id
    FROM consecutive_ministries
)
SELECT key_name, key_value, count(*) AS occurrences, min(id) AS first_id, max(id) AS last_id
FROM held
WHERE key_value IS NOT NULL
GROUP BY key_name, key_value
HAVING count(*) > 1
