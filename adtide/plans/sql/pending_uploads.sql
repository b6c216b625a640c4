SELECT call_id, api_id, dt, coalesce(CAST(created_at AS DATE) = DATE '2026-04-01', false) AS created_today
FROM api_calls
WHERE downloaded = 1 AND uploaded = 0 AND (CAST(created_at AS DATE) = DATE '2026-04-01' OR required = 1)
