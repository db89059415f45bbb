SELECT DISTINCT *
FROM request_polls
QUALIFY polled_at = max(polled_at) OVER (PARTITION BY id)
