SELECT * EXCLUDE (deleted_at) FROM stored_requests WHERE deleted_at IS NULL
