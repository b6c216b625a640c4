WITH ev AS (
    SELECT event_id, any_value(user_id) AS user_id, any_value(ad_id) AS ad_id,
           lower(trim(any_value(event_type))) AS event_type
    FROM ad_events GROUP BY event_id
),
cat AS (
    SELECT ad_id, campaign_id FROM ad_catalog
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY updated_at DESC) = 1
),
per_user AS (
    SELECT cat.campaign_id, ev.user_id, count(*) AS n
    FROM ev JOIN cat ON ev.ad_id = cat.ad_id
    WHERE ev.event_type = 'impression' AND ev.user_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT campaign_id,
       CASE WHEN n <= 5 THEN n::VARCHAR WHEN n <= 10 THEN '6-10' ELSE '11+' END AS bucket,
       count(*)::BIGINT AS users, sum(n)::BIGINT AS impressions
FROM per_user GROUP BY ALL
