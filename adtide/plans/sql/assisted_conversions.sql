WITH ev AS (
    SELECT event_id, any_value(ts) AS ts, any_value(user_id) AS user_id, any_value(ad_id) AS ad_id,
           lower(trim(any_value(event_type))) AS event_type
    FROM ad_events GROUP BY event_id
),
conv AS (
    SELECT user_id, ts, min(event_id) AS conv_id, arg_min(event_type, event_id) AS action_type FROM ev
    WHERE event_type IN ('purchase', 'add_to_cart', 'signup', 'lead', 'app_install') AND user_id IS NOT NULL
    GROUP BY user_id, ts
),
led AS (
    SELECT t.event_id, t.ts, t.ad_id, c.conv_id, c.action_type,
           row_number() OVER (PARTITION BY c.conv_id ORDER BY t.ts, t.event_id) = 1 AS opens,
           row_number() OVER (PARTITION BY c.conv_id ORDER BY t.ts DESC, t.event_id DESC) = 1 AS closes
    FROM (SELECT * FROM ev WHERE event_type IN ('impression', 'click') AND ad_id IS NOT NULL AND user_id IS NOT NULL) t
    ASOF JOIN conv c ON t.user_id = c.user_id AND t.ts < c.ts
    WHERE c.ts - t.ts <= INTERVAL 28 DAY
)
SELECT ad_id, action_type, count(*) FILTER (opens) AS opened,
       count(DISTINCT conv_id) - count(*) FILTER (closes) AS assisted, count(*) FILTER (closes) AS closed
FROM led GROUP BY ad_id, action_type
