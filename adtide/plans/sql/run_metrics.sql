WITH pend AS (
    SELECT * FROM api_calls
    WHERE downloaded = 0 AND (CAST(created_at AS DATE) = DATE '2026-04-01' OR required = 1)
),
kept AS (
    SELECT api_id, dt, max(call_id) AS call_id, count(*)::BIGINT AS duplicates FROM pend GROUP BY api_id, dt
),
k2 AS (
    SELECT k.*,
        EXISTS (SELECT 1 FROM commit_marks m WHERE m.writer_id = k.api_id AND m.snapshot = '2026-04-01' AND m.dt = k.dt) AS rec,
        EXISTS (SELECT 1 FROM call_transitions t WHERE t.call_id = k.call_id AND t.stage = 'download' AND t.phase = 'end'
                AND CAST(t.recorded_at AS DATE) = DATE '2026-04-01') AS down
    FROM kept k
),
up AS (
    SELECT a.api_id, count(*) AS n FROM api_calls a
    WHERE CAST(a.created_at AS DATE) = DATE '2026-04-01'
      AND EXISTS (SELECT 1 FROM call_transitions t WHERE t.call_id = a.call_id AND t.stage = 'upload' AND t.phase = 'end'
                  AND CAST(t.recorded_at AS DATE) = DATE '2026-04-01')
    GROUP BY a.api_id
)
SELECT a.api_id,
       coalesce((SELECT count(*) FROM k2 WHERE k2.api_id = a.api_id), 0)::BIGINT AS planned,
       coalesce((SELECT count(*) FILTER (WHERE rec) FROM k2 WHERE k2.api_id = a.api_id), 0)::BIGINT AS recovered,
       coalesce((SELECT count(*) FILTER (WHERE NOT rec) FROM k2 WHERE k2.api_id = a.api_id), 0)::BIGINT AS remaining,
       coalesce((SELECT count(*) FILTER (WHERE down) FROM k2 WHERE k2.api_id = a.api_id), 0)::BIGINT AS downloaded,
       coalesce((SELECT n FROM up WHERE up.api_id = a.api_id), 0)::BIGINT AS uploaded
FROM (SELECT DISTINCT api_id FROM api_calls) a
