WITH p AS (
    SELECT path, bytes, split_part(path, '/', 1) AS a, split_part(path, '/', 2) AS b, len(string_split(path, '/')) AS n
    FROM file_listing
),
k AS (
    SELECT path, bytes,
        CASE WHEN n >= 3 AND starts_with(a, 'snapshot=') AND starts_with(b, 'dt=') THEN 'current'
             WHEN n >= 3 AND starts_with(a, 'snapshot_date=') AND starts_with(b, 'date=') THEN 'legacy' END AS layout,
        substr(a, strpos(a, '=') + 1) AS snapshot, substr(b, strpos(b, '=') + 1) AS dt
    FROM p
)
SELECT snapshot, dt, layout, count(*)::BIGINT AS files, count(*) FILTER (WHERE (path LIKE '%.json.gz' AND NOT starts_with(string_split(path, '/')[-1], '_') AND NOT starts_with(string_split(path, '/')[-1], '.')))::BIGINT AS data_files,
       coalesce(sum(bytes) FILTER (WHERE (path LIKE '%.json.gz' AND NOT starts_with(string_split(path, '/')[-1], '_') AND NOT starts_with(string_split(path, '/')[-1], '.'))), 0)::BIGINT AS bytes
FROM k WHERE layout IS NOT NULL GROUP BY ALL
