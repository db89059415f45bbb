WITH unpaid AS (
    SELECT driver_id, created_at, coalesce(advance, 0) AS advance, coalesce(balance, 0) AS balance
    FROM liquidations AS settlement
    JOIN requests ON requests.id = request_id
    WHERE was_paid IS NOT TRUE AND settlement.id IN (
        SELECT max(id) FROM liquidations WHERE date_annulled IS NULL GROUP BY request_id
    )
)
SELECT
    driver_id,
    count(*) AS open_count,
    sum(advance)::BIGINT AS advances,
    sum(balance)::BIGINT AS balance_due,
    sum(if(created_at >= TIMESTAMP '2026-01-08 12:00', balance, 0))::BIGINT AS due_recent,
    sum(if(created_at >= TIMESTAMP '2025-12-16 12:00', balance, 0))::BIGINT - due_recent AS due_month,
    balance_due - due_recent - due_month AS due_older
FROM unpaid
GROUP BY driver_id
