WITH f AS (
    SELECT regexp_extract(path, '^[^/]*/(dt|date)=([^/]*)/', 2) AS dt, count(*) AS files
    FROM file_listing
    WHERE path LIKE '%.json.gz' AND NOT regexp_matches(path, '(^|/)[_.][^/]*$') AND bytes > 0
      AND (path LIKE 'snapshot=2026-04-01/%' OR path LIKE 'snapshot\_date=2026-04-01/%' ESCAPE '\')
      AND regexp_matches(path, '^[^/]*/(dt|date)=[^/]*/')
    GROUP BY 1
)
SELECT a.call_id, a.api_id, a.dt, coalesce(f.files, 0)::BIGINT AS files, coalesce(f.files, 0) > 0 AS found
FROM api_calls a LEFT JOIN f ON f.dt = a.dt
WHERE a.downloaded = 1 AND a.uploaded = 0 AND CAST(a.created_at AS DATE) = DATE '2026-04-01'
