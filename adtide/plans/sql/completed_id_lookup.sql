WITH pend AS (
    SELECT * FROM api_calls
    WHERE downloaded = 0 AND (CAST(created_at AS DATE) = DATE '2026-04-01' OR required = 1)
),
kept AS (
    SELECT api_id, dt, max(call_id) AS call_id, count(*)::BIGINT AS duplicates FROM pend GROUP BY api_id, dt
)
SELECT k.call_id, k.api_id, k.dt, min(t.recorded_at) AS ended_at
FROM kept k JOIN call_transitions t ON t.call_id = k.call_id
WHERE t.stage = 'download' AND t.phase = 'end' AND CAST(t.recorded_at AS DATE) = DATE '2026-04-01'
GROUP BY ALL
