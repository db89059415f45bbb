SELECT
    event.id AS event_id,
    delivery.id AS delivery_id,
    request_id,
    created_at AS loaded_at,
    date_comply AS delivered_at
FROM status_events AS event
JOIN comply_destinations AS delivery USING (request_id)
WHERE requeststatus_id = 7 AND accomplished AND NOT annulled
    AND date_comply BETWEEN created_at AND created_at + INTERVAL 7 DAY
