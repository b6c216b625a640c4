WITH pend AS (
    SELECT * FROM api_calls
    WHERE downloaded = 0 AND (CAST(created_at AS DATE) = DATE '2026-04-01' OR required = 1)
),
kept AS (
    SELECT api_id, dt, max(call_id) AS call_id, count(*)::BIGINT AS duplicates FROM pend GROUP BY api_id, dt
)
SELECT k.api_id, k.dt, k.call_id,
       CASE WHEN EXISTS (SELECT 1 FROM commit_marks m WHERE m.writer_id = k.api_id AND m.snapshot = '2026-04-01'
                         AND m.dt = k.dt) THEN 'recover' ELSE 'fetch' END AS action
FROM kept k
