SELECT
    id AS solicitud_request,
    (SELECT max(created_at) FROM status_events WHERE request_id = request.id AND requeststatus_id = 7)
        AS fecha_fin_cargue,
    EXISTS (SELECT 1 FROM status_events WHERE request_id = request.id AND requeststatus_id = 7)
        AS reporto_fin_cargue
FROM requests AS request
