WITH l AS (SELECT path, count(*) AS n FROM report_lines GROUP BY path),
f AS (
    SELECT path, CASE WHEN starts_with(split_part(path, '/', 1), 'snapshot=') THEN substr(split_part(path, '/', 1), 10)
            WHEN starts_with(split_part(path, '/', 1), 'snapshot_date=') THEN substr(split_part(path, '/', 1), 15) END AS snapshot, CASE WHEN len(string_split(path, '/')) < 2 THEN NULL
            WHEN starts_with(split_part(path, '/', 2), 'dt=') THEN substr(split_part(path, '/', 2), 4)
            WHEN starts_with(split_part(path, '/', 2), 'date=') THEN substr(split_part(path, '/', 2), 6) END AS dt, bytes
    FROM file_listing WHERE (path LIKE '%.json.gz' AND NOT starts_with(string_split(path, '/')[-1], '_') AND NOT starts_with(string_split(path, '/')[-1], '.'))
),
rpf AS (SELECT f.path, f.snapshot, f.dt, f.bytes, coalesce(l.n, 0)::BIGINT AS lines FROM f LEFT JOIN l USING (path)),
t AS (
    SELECT snapshot, count(*)::BIGINT AS files, sum(lines)::BIGINT AS total_rows, sum(bytes)::BIGINT AS total_bytes
    FROM rpf GROUP BY snapshot
),
c AS (
    SELECT *, (total_rows // files)::BIGINT AS mean_rows, (total_bytes // files)::BIGINT AS mean_bytes FROM t
),
codes AS (
    SELECT *,
        (CASE WHEN total_rows < 70000 THEN 1 WHEN mean_rows < 1000 THEN 3 ELSE 0 END)::INTEGER AS row_code,
        (CASE WHEN total_bytes < 12582912 THEN 5 WHEN mean_bytes < 201400 THEN 7 ELSE 0 END)::INTEGER AS size_code
    FROM c
)
SELECT snapshot, files, total_rows, total_bytes, mean_rows, mean_bytes, row_code, size_code,
       (row_code + size_code)::INTEGER AS status, row_code + size_code = 0 AS passed,
       (CASE WHEN row_code + size_code = 0 THEN 0 ELSE 199 END)::INTEGER AS exit_code
FROM codes
