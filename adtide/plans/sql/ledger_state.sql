WITH t AS (SELECT DISTINCT * FROM call_transitions),
f AS (
    SELECT call_id,
           count(DISTINCT recorded_at) FILTER (WHERE stage = 'download' AND phase = 'start') AS att,
           bool_or(stage = 'download' AND phase = 'end') AS d,
           bool_or(stage = 'upload' AND phase = 'start') AS us,
           bool_or(stage = 'upload' AND phase = 'end') AS u,
           max(recorded_at) AS last_at
    FROM t GROUP BY call_id
)
SELECT a.call_id, a.api_id, a.dt, coalesce(f.att, 0)::BIGINT AS download_attempts, coalesce(f.d, false) AS downloaded,
       coalesce(f.us, false) AS upload_started, coalesce(f.u, false) AS uploaded, f.last_at,
       coalesce(a.downloaded = coalesce(f.d, false)::INTEGER AND a.uploaded = coalesce(f.u, false)::INTEGER, false) AS ledger_agrees
FROM api_calls a LEFT JOIN f USING (call_id)
