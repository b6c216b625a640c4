WITH chosen AS (
    SELECT dt, max(snapshot) AS snapshot FROM insights WHERE snapshot <= '2026-03-31' GROUP BY dt
)
SELECT i.* EXCLUDE (snapshot)
FROM insights i JOIN chosen c ON i.dt = c.dt AND i.snapshot = c.snapshot
