WITH latest AS (
    SELECT snapshot, dt, writer_id, row_count FROM commit_marks WHERE dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY writer_id, snapshot, dt ORDER BY marked_at DESC, mark_id DESC) = 1
),
m AS (
    SELECT snapshot, dt, count(DISTINCT writer_id)::BIGINT AS writers, sum(row_count)::BIGINT AS marked_rows
    FROM latest GROUP BY 1, 2
),
a AS (
    SELECT snapshot, dt, count(*)::BIGINT AS actual_rows FROM insights GROUP BY 1, 2
)
SELECT coalesce(m.snapshot, a.snapshot) AS snapshot, coalesce(m.dt, a.dt) AS dt,
       coalesce(m.writers, 0)::BIGINT AS writers, m.marked_rows, coalesce(a.actual_rows, 0)::BIGINT AS actual_rows,
       coalesce(m.marked_rows = coalesce(a.actual_rows, 0), false) AS matches
FROM m FULL JOIN a ON m.snapshot = a.snapshot AND m.dt = a.dt
