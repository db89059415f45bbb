WITH choices AS (
    SELECT
        request_id,
        coalesce(max(id) FILTER (date_annulled IS NULL), max(id)) AS chosen,
        count(date_annulled) = count(*) AS all_annulled
    FROM liquidations
    GROUP BY request_id
)
SELECT
    request.id AS solicitud_request,
    consecutive AS liquidacion_consecutivo,
    advance AS anticipos_girados,
    balance AS saldo_liquidacion,
    deductions AS deducciones,
    agreed_value_to_pay_driver AS valor_acordado_conductor,
    was_paid AS liquidacion_pagada,
    legalized AS liquidacion_legalizada,
    all_annulled AS liquidacion_anulada
FROM requests AS request
LEFT JOIN choices ON choices.request_id = request.id
LEFT JOIN liquidations AS settlement ON settlement.id = chosen
