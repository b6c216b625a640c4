WITH ev AS (
    SELECT event_id, any_value(received_at) AS received_at, any_value(ad_id) AS ad_id,
           lower(trim(any_value(event_type))) AS event_type, any_value(device) AS device,
           any_value(placement) AS placement, any_value(cost) AS cost, strftime(any_value(ts), '%Y-%m-%d') AS dt
    FROM ad_events GROUP BY event_id
),
t AS (
    SELECT * FROM ev
    WHERE event_type IN ('impression', 'click') AND ad_id IS NOT NULL AND dt BETWEEN '2026-01-01' AND '2026-03-31'
      AND received_at < CAST(least(CAST(dt AS DATE) + INTERVAL 3 DAY, DATE '2026-04-01') AS TIMESTAMP)
),
g AS (
    SELECT dt, ad_id, device, placement,
           count(*) FILTER (WHERE event_type = 'impression') AS impressions,
           count(*) FILTER (WHERE event_type = 'click') AS clicks,
           coalesce(sum(cost), 0) AS spend
    FROM t GROUP BY ALL
)
SELECT dt, count(*)::BIGINT AS rows, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       coalesce(sum(spend), 0)::DOUBLE AS spend
FROM g GROUP BY dt
