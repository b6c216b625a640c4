WITH p AS (
    SELECT path, split_part(path, '/', 1) AS a,
           CASE WHEN len(string_split(path, '/')) >= 3 THEN split_part(path, '/', 2) END AS b,
           string_split(path, '/')[-1] AS name
    FROM file_listing
),
t AS (
    SELECT path,
           CASE WHEN strpos(a, '=') > 0 THEN substr(a, strpos(a, '=') + 1) END AS snapshot_text,
           CASE WHEN strpos(b, '=') > 0 THEN substr(b, strpos(b, '=') + 1) END AS dt_text,
           CASE WHEN name LIKE '%.done' THEN split_part(name, '.', 1) END AS marker_date_text
    FROM p
)
SELECT path,
       snapshot_text, CASE WHEN regexp_matches(snapshot_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(snapshot_text AS DATE) END AS snapshot_date,
       dt_text, CASE WHEN regexp_matches(dt_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(dt_text AS DATE) END AS dt_date,
       marker_date_text, CASE WHEN regexp_matches(marker_date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(marker_date_text AS DATE) END AS marker_date
FROM t
