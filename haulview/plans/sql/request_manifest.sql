WITH choices AS (
    SELECT request_id, coalesce(max(id) FILTER (consecutive_manifest IS NOT NULL), max(id)) AS chosen
    FROM consecutive_ministries
    GROUP BY request_id
)
SELECT
    request.id AS solicitud_request,
    consecutive_manifest AS manifiesto,
    consecutive_remesa AS remesa,
    chosen AS filing_id
FROM requests AS request
LEFT JOIN choices ON choices.request_id = request.id
LEFT JOIN consecutive_ministries AS filing ON filing.id = chosen
