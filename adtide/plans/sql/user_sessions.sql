WITH ev AS (
    SELECT event_id, any_value(ts) AS ts, any_value(user_id) AS user_id, any_value(cost) AS cost,
           lower(trim(any_value(event_type))) AS event_type
    FROM ad_events WHERE received_at - ts <= INTERVAL 72 HOUR AND user_id IS NOT NULL GROUP BY event_id
),
gaps AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS opens FROM ev),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM gaps)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'impression') AS impressions, count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type IN ('purchase', 'add_to_cart', 'signup', 'lead', 'app_install')) AS conversions,
       coalesce(sum(cost), 0) AS spend
FROM numbered GROUP BY user_id, session
