WITH l AS (SELECT path, count(*) AS n FROM report_lines GROUP BY path),
f AS (
    SELECT path, CASE WHEN starts_with(split_part(path, '/', 1), 'snapshot=') THEN substr(split_part(path, '/', 1), 10)
            WHEN starts_with(split_part(path, '/', 1), 'snapshot_date=') THEN substr(split_part(path, '/', 1), 15) END AS snapshot, CASE WHEN len(string_split(path, '/')) < 2 THEN NULL
            WHEN starts_with(split_part(path, '/', 2), 'dt=') THEN substr(split_part(path, '/', 2), 4)
            WHEN starts_with(split_part(path, '/', 2), 'date=') THEN substr(split_part(path, '/', 2), 6) END AS dt, bytes
    FROM file_listing WHERE (path LIKE '%.json.gz' AND NOT starts_with(string_split(path, '/')[-1], '_') AND NOT starts_with(string_split(path, '/')[-1], '.'))
),
rpf AS (SELECT f.path, f.snapshot, f.dt, f.bytes, coalesce(l.n, 0)::BIGINT AS lines FROM f LEFT JOIN l USING (path))
SELECT path, snapshot, dt, bytes, lines FROM rpf
