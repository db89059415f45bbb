-- All columns but the assigned number, whose choice is free.
SELECT id, stored.id IS NULL AS is_new, surrogate_id AS previous_surrogate_id
FROM requests
FULL JOIN stored_requests AS stored USING (id)
