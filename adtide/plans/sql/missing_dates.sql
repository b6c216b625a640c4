WITH snap_days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-01-02', DATE '2026-04-01', INTERVAL 1 DAY) t(d)
),
data_days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY) t(d)
)
SELECT day, 'no_snapshot' AS kind FROM snap_days
WHERE strftime(day, '%Y-%m-%d') NOT IN (SELECT snapshot FROM insights WHERE snapshot IS NOT NULL)
UNION ALL
SELECT day, 'no_data' AS kind FROM data_days
WHERE strftime(day, '%Y-%m-%d') NOT IN (SELECT dt FROM insights WHERE dt IS NOT NULL)
