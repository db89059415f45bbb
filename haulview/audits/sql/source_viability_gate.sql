WITH recent AS (
    SELECT id, booking_id FROM requests
    WHERE created_at >= TIMESTAMP '2026-01-08 12:00' AND created_at < TIMESTAMP '2026-01-15 12:00'
),
logs AS (
    SELECT count(*) AS n, count(*) - count(requeststatatusold_id) AS geneses
    FROM status_events WHERE request_id IN (SELECT id FROM recent) GROUP BY request_id
),
filings AS (
    SELECT count(*) AS n
    FROM consecutive_ministries WHERE request_id IN (SELECT id FROM recent) GROUP BY request_id
),
booked AS (SELECT id FROM bookings WHERE id IN (SELECT booking_id FROM recent)),
sites AS (SELECT * FROM booking_addresses WHERE booking_id IN (SELECT id FROM booked)),
stops AS (
    SELECT count(*) AS n, count_if(load_address) AS loads, count_if(unload_address) AS unloads
    FROM sites GROUP BY booking_id
)
SELECT
    (SELECT count(*) FROM recent) AS window_requests,
    (SELECT avg(n) FROM logs) AS mean_events,
    (SELECT max(n) FROM logs) AS max_events,
    (SELECT count(*) FROM logs WHERE geneses = 1) AS one_genesis,
    (SELECT count(*) FROM filings WHERE n > 1) AS multi_manifest,
    (SELECT count(*) FROM booked) AS window_bookings,
    (SELECT avg(n) FROM stops) AS mean_addresses,
    (SELECT max(n) FROM stops) AS max_addresses,
    (SELECT count(*) FROM stops WHERE loads > 1) AS multi_load,
    (SELECT count(*) FROM stops WHERE unloads > 1) AS multi_unload,
    (SELECT count(*) FROM sites WHERE load_address AND unload_address) AS both_roles,
    (SELECT count(*) FROM sites WHERE address_id IS NULL) AS null_addresses
