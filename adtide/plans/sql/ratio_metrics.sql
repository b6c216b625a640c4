WITH ev AS (
    SELECT event_id, any_value(ts) AS ts, any_value(received_at) AS received_at, any_value(user_id) AS user_id,
           any_value(ad_id) AS ad_id, lower(trim(any_value(event_type))) AS event_type, any_value(device) AS device,
           any_value(placement) AS placement, any_value(feed_position) AS feed_position,
           any_value(click_target) AS click_target, any_value(social) AS social, any_value(cost) AS cost,
           any_value(action_value) AS action_value, strftime(any_value(ts), '%Y-%m-%d') AS dt
    FROM ad_events GROUP BY event_id
),
cat AS (
    SELECT * FROM ad_catalog QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY updated_at DESC) = 1
),
kept AS (
    SELECT * FROM cat
    WHERE effective_status IN ('ACTIVE', 'PAUSED', 'DELETED', 'ARCHIVED', 'CAMPAIGN_PAUSED', 'ADSET_PAUSED')
),
tch AS (
    SELECT ev.* FROM ev WHERE event_type IN ('impression', 'click') AND ad_id IS NOT NULL
),
g AS (
    SELECT t.dt, t.ad_id, t.device AS impression_device, t.placement,
           count(*) FILTER (WHERE event_type = 'impression')::BIGINT AS impressions,
           count(DISTINCT user_id) FILTER (WHERE event_type = 'impression')::BIGINT AS reach,
           count(DISTINCT user_id) FILTER (WHERE event_type = 'click') AS uc,
           count(DISTINCT user_id) FILTER (WHERE event_type = 'click' AND click_target = 'link') AS ulc
    FROM tch t WHERE t.ad_id IN (SELECT ad_id FROM kept)
    GROUP BY t.dt, t.ad_id, t.device, t.placement
)
SELECT dt, ad_id, impression_device, placement, impressions, reach,
       CASE WHEN reach > 0 THEN impressions / reach END::DOUBLE AS frequency,
       CASE WHEN reach > 0 THEN 100.0 * uc / reach END::DOUBLE AS unique_ctr,
       CASE WHEN reach > 0 THEN 100.0 * ulc / reach END::DOUBLE AS unique_inline_link_clicks_ctr
FROM g
