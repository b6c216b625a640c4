SELECT path, CASE WHEN starts_with(split_part(path, '/', 1), 'snapshot=') THEN substr(split_part(path, '/', 1), 10)
            WHEN starts_with(split_part(path, '/', 1), 'snapshot_date=') THEN substr(split_part(path, '/', 1), 15) END AS snapshot, CASE WHEN len(string_split(path, '/')) < 2 THEN NULL
            WHEN starts_with(split_part(path, '/', 2), 'dt=') THEN substr(split_part(path, '/', 2), 4)
            WHEN starts_with(split_part(path, '/', 2), 'date=') THEN substr(split_part(path, '/', 2), 6) END AS dt,
       CASE WHEN starts_with(string_split(path, '/')[-1], '_') OR starts_with(string_split(path, '/')[-1], '.') THEN 'hidden'
            WHEN path LIKE '%.json.gz' THEN 'data' WHEN path LIKE '%.done' THEN 'marker' ELSE 'other' END AS kind,
       bytes, modified_at
FROM file_listing
