WITH ev AS (
    SELECT event_id, any_value(ad_id) AS ad_id, lower(trim(any_value(event_type))) AS event_type,
           strftime(any_value(ts), '%Y-%m-%d') AS dt, any_value(cost) AS cost
    FROM ad_events GROUP BY event_id
),
cat AS (
    SELECT * FROM ad_catalog QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY updated_at DESC) = 1
),
daily AS (
    SELECT cat.campaign_id, ev.dt, coalesce(sum(ev.cost), 0)::DOUBLE AS spend
    FROM ev JOIN cat ON ev.ad_id = cat.ad_id
    WHERE ev.event_type IN ('impression', 'click')
      AND cat.effective_status IN ('ACTIVE', 'PAUSED', 'DELETED', 'ARCHIVED', 'CAMPAIGN_PAUSED', 'ADSET_PAUSED')
    GROUP BY 1, 2
),
run AS (
    SELECT campaign_id, dt, spend,
           sum(spend) OVER (PARTITION BY campaign_id ORDER BY dt ROWS UNBOUNDED PRECEDING) AS cumulative_spend,
           sum(spend) OVER (PARTITION BY campaign_id) AS total
    FROM daily
)
SELECT campaign_id, dt, spend, cumulative_spend,
       CASE WHEN total = 0 THEN NULL ELSE cumulative_spend / total END AS share
FROM run
