SELECT DISTINCT * EXCLUDE (polled_at) FROM request_polls
