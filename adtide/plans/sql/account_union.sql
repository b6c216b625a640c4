WITH l AS (
    SELECT line, split_part(path, '/', 1) AS a, split_part(path, '/', 2) AS b FROM report_lines
    WHERE starts_with(path, 'snapshot=2026-03-31/') OR starts_with(path, 'snapshot_date=2026-03-31/')
),
o AS (
    SELECT CASE WHEN starts_with(b, 'dt=') THEN substr(b, 4) WHEN starts_with(b, 'date=') THEN substr(b, 6) END AS dt,
           line
    FROM l WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT dt, json_extract_string(line, '$.account_id') AS account_id, count(*)::BIGINT AS objects,
       min(len(json_keys(line)))::INTEGER AS min_keys, max(len(json_keys(line)))::INTEGER AS max_keys
FROM o GROUP BY ALL
