WITH s AS (
    SELECT snapshot, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt)::BIGINT AS dates,
           count(*)::BIGINT AS rows
    FROM insights GROUP BY snapshot
),
m AS (
    SELECT snapshot, count(DISTINCT writer_id)::BIGINT AS writers FROM commit_marks WHERE dt IS NULL GROUP BY snapshot
)
SELECT s.*, m.snapshot IS NOT NULL AS finished, coalesce(m.writers, 0)::BIGINT AS writers_finished
FROM s LEFT JOIN m ON s.snapshot = m.snapshot
