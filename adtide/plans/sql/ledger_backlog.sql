SELECT api_id,
       count(*) FILTER (WHERE required = 1 AND downloaded = 0)::BIGINT AS required_pending,
       min(dt) FILTER (WHERE required = 1 AND downloaded = 0) AS oldest_required_dt,
       count(*) FILTER (WHERE downloaded = 1 AND uploaded = 0 AND created_at < TIMESTAMP '2026-04-01')::BIGINT AS stranded,
       count(*) FILTER (WHERE required = 0 AND downloaded = 0 AND created_at < TIMESTAMP '2026-04-01')::BIGINT AS stale_failed
FROM api_calls GROUP BY api_id
