WITH s AS (
    SELECT call_id, stage, max(recorded_at) AS last_start FROM call_transitions
    WHERE phase = 'start' AND recorded_at <= TIMESTAMP '2026-04-01 12:00:00' AND stage IN ('download', 'upload')
    GROUP BY ALL
)
SELECT s.call_id, s.stage, a.api_id, a.dt, s.last_start
FROM s JOIN api_calls a USING (call_id)
WHERE s.last_start < TIMESTAMP '2026-04-01 11:00:00'
  AND NOT EXISTS (SELECT 1 FROM call_transitions e WHERE e.call_id = s.call_id AND e.stage = s.stage AND e.phase = 'end'
                  AND e.recorded_at BETWEEN s.last_start AND TIMESTAMP '2026-04-01 12:00:00')
