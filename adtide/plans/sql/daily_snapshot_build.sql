WITH ev AS (
    SELECT event_id, any_value(ts) AS ts, any_value(received_at) AS received_at, any_value(user_id) AS user_id,
           any_value(ad_id) AS ad_id, lower(trim(any_value(event_type))) AS event_type,
           any_value(device) AS device, any_value(placement) AS placement, any_value(cost) AS cost,
           strftime(any_value(ts), '%Y-%m-%d') AS dt
    FROM ad_events GROUP BY event_id
)
SELECT '2026-03-30' AS snapshot, dt, CAST(ad_id AS VARCHAR) AS ad_id, device AS impression_device, placement,
       count(*) FILTER (WHERE event_type = 'impression')::BIGINT AS impressions,
       count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
       coalesce(sum(cost), 0)::DOUBLE AS spend,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'impression')::BIGINT AS reach
FROM ev
WHERE event_type IN ('impression', 'click') AND ad_id IS NOT NULL
  AND dt BETWEEN '2026-03-27' AND '2026-03-29' AND received_at < TIMESTAMP '2026-03-30 00:00:00'
GROUP BY ALL
