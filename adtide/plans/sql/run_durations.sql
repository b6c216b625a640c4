WITH s AS (
    SELECT execution_id, min(recorded_at) AS started_at, arg_min(api_id, recorded_at) AS api_id
    FROM run_log WHERE phase = 'start' GROUP BY execution_id
),
e AS (
    SELECT s.execution_id, min(r.recorded_at) AS ended_at FROM s JOIN run_log r
      ON r.execution_id = s.execution_id AND r.phase = 'end' AND r.recorded_at >= s.started_at
    GROUP BY s.execution_id
)
SELECT s.execution_id, s.api_id, s.started_at, e.ended_at,
       ((epoch_us(e.ended_at) - epoch_us(s.started_at)) / 1e6)::DOUBLE AS seconds, e.ended_at IS NULL AS open
FROM s LEFT JOIN e USING (execution_id)
