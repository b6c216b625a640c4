WITH d AS (
    SELECT writer_id, snapshot, dt, count(*)::BIGINT AS marks,
           arg_max(row_count, (marked_at, mark_id)) AS row_count
    FROM commit_marks WHERE dt IS NOT NULL GROUP BY ALL
)
SELECT d.*, EXISTS (SELECT 1 FROM commit_marks m WHERE m.writer_id = d.writer_id AND m.snapshot = d.snapshot
                     AND m.dt IS NULL) AS snapshot_finished
FROM d
