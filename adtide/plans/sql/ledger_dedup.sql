WITH pend AS (
    SELECT * FROM api_calls
    WHERE downloaded = 0 AND (CAST(created_at AS DATE) = DATE '2026-04-01' OR required = 1)
),
kept AS (
    SELECT api_id, dt, max(call_id) AS call_id, count(*)::BIGINT AS duplicates FROM pend GROUP BY api_id, dt
)
SELECT api_id, dt, call_id, duplicates FROM kept
