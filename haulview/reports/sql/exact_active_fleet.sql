-- The numbers that ``approx_active_fleet`` estimates.
SELECT
    day::DATE AS report_day,
    transport_company_id,
    count(*) AS request_count,
    count(DISTINCT vehicle_id) AS vehicles,
    count(DISTINCT driver_id) AS drivers
FROM generate_series(DATE '2025-12-01', DATE '2026-01-15', INTERVAL 1 DAY) days (day)
JOIN requests ON created_at::DATE BETWEEN day::DATE - 6 AND day::DATE
GROUP BY day, transport_company_id
