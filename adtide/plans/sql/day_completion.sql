WITH c AS (
    SELECT api_id,
           count(*) FILTER (WHERE downloaded = 0 AND (CAST(created_at AS DATE) = DATE '2026-04-01' OR required = 1))::BIGINT AS d,
           count(*) FILTER (WHERE downloaded = 1 AND uploaded = 0 AND CAST(created_at AS DATE) = DATE '2026-04-01')::BIGINT AS u
    FROM api_calls GROUP BY api_id
)
SELECT api_id, d AS downloads_pending, u AS uploads_pending, d = 0 AS download_finished, u = 0 AS upload_finished,
       d = 0 AND u = 0 AS finished
FROM c
