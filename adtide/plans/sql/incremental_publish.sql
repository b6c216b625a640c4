WITH finished AS (
    SELECT DISTINCT snapshot FROM commit_marks WHERE dt IS NULL
),
chosen AS (
    SELECT dt, max(snapshot) AS snapshot
    FROM insights WHERE snapshot IN (SELECT snapshot FROM finished)
    GROUP BY dt
)
SELECT i.* EXCLUDE (snapshot)
FROM insights i JOIN chosen c ON i.dt = c.dt AND i.snapshot = c.snapshot
