WITH summaries AS (
    SELECT
        request_id,
        count(*) AS cumplidos_total,
        count(nullif(accomplished, false)) AS cumplidos_ok,
        count(nullif(annulled, false)) AS cumplidos_anulados,
        max(date_comply) AS fecha_ultimo_cumplido,
        min(accomplished) FILTER (annulled IS FALSE) AS viaje_cumplido
    FROM comply_destinations
    GROUP BY request_id
)
SELECT id AS solicitud_request, summaries.* EXCLUDE (request_id)
FROM requests
LEFT JOIN summaries ON request_id = id
