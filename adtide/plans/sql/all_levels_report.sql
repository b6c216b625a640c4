WITH ev AS (
    SELECT event_id, any_value(ts) AS ts, any_value(user_id) AS user_id, any_value(ad_id) AS ad_id, any_value(cost) AS cost,
           lower(trim(any_value(event_type))) AS event_type, any_value(device) AS device, any_value(placement) AS placement
    FROM ad_events GROUP BY event_id
),
cat AS (
    SELECT * FROM ad_catalog QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY updated_at DESC) = 1
),
kept AS (
    SELECT strftime(ts, '%Y-%m-%d') AS dt, ev.*, adset_id, campaign_id, account_id
    FROM ev JOIN cat USING (ad_id)
    WHERE event_type IN ('impression', 'click')
      AND effective_status IN ('ACTIVE', 'PAUSED', 'DELETED', 'ARCHIVED', 'CAMPAIGN_PAUSED', 'ADSET_PAUSED')
),
lev AS (
    SELECT 'ad' AS level, ad_id AS entity_id, * FROM kept
    UNION ALL SELECT 'adset', adset_id, * FROM kept
    UNION ALL SELECT 'campaign', campaign_id, * FROM kept
    UNION ALL SELECT 'account', account_id, * FROM kept
),
both_ways AS (
    SELECT false AS split, NULL AS impression_device, NULL AS place, * FROM lev
    UNION ALL SELECT true, device, placement, * FROM lev
)
SELECT dt, level, entity_id, split, impression_device, place AS placement,
       count(*) FILTER (event_type = 'impression') AS impressions, count(*) FILTER (event_type = 'click') AS clicks,
       coalesce(sum(cost), 0) AS spend,
       count(DISTINCT user_id) FILTER (event_type = 'impression') AS reach,
       count(DISTINCT user_id) FILTER (event_type = 'click') AS unique_clicks
FROM both_ways GROUP BY dt, level, entity_id, split, impression_device, place
