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
)
SELECT t.ad_id, count(*)::BIGINT AS touches, any_value(c.effective_status) AS effective_status,
       coalesce(any_value(c.effective_status) IN ('ACTIVE', 'PAUSED', 'DELETED', 'ARCHIVED', 'CAMPAIGN_PAUSED', 'ADSET_PAUSED'), false) AS kept
FROM tch t LEFT JOIN cat c ON t.ad_id = c.ad_id
GROUP BY t.ad_id
