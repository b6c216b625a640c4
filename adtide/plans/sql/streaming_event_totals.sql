WITH ev AS (
    SELECT event_id, any_value(ts) AS ts, any_value(received_at) AS received_at, any_value(ad_id) AS ad_id,
           lower(trim(any_value(event_type))) AS event_type, any_value(cost) AS cost
    FROM ad_events GROUP BY event_id
)
SELECT strftime(ts, '%Y-%m-%d') AS dt, ad_id,
       count(*) FILTER (WHERE event_type = 'impression')::BIGINT AS impressions,
       count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
       coalesce(sum(cost), 0)::DOUBLE AS spend
FROM ev
WHERE event_type IN ('impression', 'click') AND ad_id IS NOT NULL
  AND received_at <= ts + INTERVAL 72 HOUR
GROUP BY 1, 2
