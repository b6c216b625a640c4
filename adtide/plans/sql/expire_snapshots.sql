WITH f AS (
    SELECT split_part(path, '/', 1) AS folder, bytes FROM file_listing
    WHERE (starts_with(split_part(path, '/', 1), 'snapshot=') OR starts_with(split_part(path, '/', 1), 'snapshot_date='))
      AND len(string_split(path, '/')) >= 2
),
g AS (SELECT folder, count(*)::BIGINT AS files, sum(bytes)::BIGINT AS bytes FROM f GROUP BY folder),
d AS (
    SELECT *, substr(folder, strpos(folder, '=') + 1) AS s FROM g
)
SELECT folder,
       CASE WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(s AS DATE) END AS snapshot_date,
       files, bytes,
       coalesce(CASE WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(s AS DATE) END < DATE '2026-03-26', false) AS expire
FROM d
