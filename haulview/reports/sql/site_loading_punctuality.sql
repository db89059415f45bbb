WITH visits AS (
    SELECT DISTINCT address_id, site.name AS site_name, request.id, loading_date
    FROM requests AS request
    JOIN booking_addresses USING (booking_id)
    JOIN lookups AS site ON site.kind = 'addresses' AND site.id = address_id
    WHERE load_address
),
delays AS (
    SELECT *, epoch((
        SELECT max(created_at) FROM status_events WHERE request_id = visits.id AND requeststatus_id = 7
    ) - loading_date) / 60 AS delay
    FROM visits
)
SELECT
    address_id,
    site_name,
    count(*) AS request_count,
    count(delay) AS measured,
    count(*) FILTER (delay > 0) AS late,
    avg(delay) AS mean_delay_minutes,
    max(delay) AS max_delay_minutes
FROM delays
GROUP BY address_id, site_name
