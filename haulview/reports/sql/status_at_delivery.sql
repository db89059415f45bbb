SELECT
    delivery.id AS delivery_id,
    delivery.request_id,
    date_comply,
    event.id AS event_id,
    requeststatus_id,
    epoch(date_comply - created_at) AS age_seconds
FROM comply_destinations AS delivery
LEFT JOIN status_events AS event
    ON event.request_id = delivery.request_id
    AND requeststatus_id IS NOT NULL AND created_at <= date_comply
QUALIFY row_number() OVER (PARTITION BY delivery.id ORDER BY created_at DESC, event.id DESC) = 1
