WITH ev AS (
    SELECT event_id, any_value(ts) AS ts, min(received_at) AS received_at FROM ad_events GROUP BY event_id
),
d AS (
    SELECT strftime(ts, '%Y-%m-%d') AS dt,
           (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay
    FROM ev
)
SELECT dt,
       CASE WHEN delay < 0 THEN 'early' WHEN delay < 3600 THEN '<1h' WHEN delay < 86400 THEN '1h-24h'
            WHEN delay < 259200 THEN '1d-3d' ELSE '3d+' END AS bucket,
       count(*)::BIGINT AS events, max(delay)::DOUBLE AS max_delay_seconds
FROM d GROUP BY ALL
