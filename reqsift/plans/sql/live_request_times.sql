SELECT DISTINCT request_id, host, timezone('UTC', coalesce(received_at, logged_at)) AS happened_at
FROM live_requests
