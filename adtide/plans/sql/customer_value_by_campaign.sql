WITH ads AS (SELECT ad_id, arg_max(campaign_id, updated_at) AS campaign_id FROM ad_catalog GROUP BY ad_id),
ev AS (
    SELECT event_id, any_value(ts) AS ts, any_value(user_id) AS user_id, any_value(ad_id) AS ad_id,
           lower(trim(any_value(event_type), E' \t\r\n')) AS event_type, any_value(action_value) AS action_value
    FROM ad_events GROUP BY event_id
),
people AS (
    SELECT user_id, ts AS first_ts, date_trunc('week', ts)::DATE AS cohort_week, campaign_id
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS place FROM ev
        WHERE event_type IN ('impression', 'click') AND ad_id IS NOT NULL AND user_id IS NOT NULL
    ) LEFT JOIN ads USING (ad_id)
    WHERE place = 1
),
weeks AS (
    SELECT cohort_week, campaign_id, ((epoch_us(ts) - epoch_us(first_ts)) // 604800000000)::INT AS week,
           count(DISTINCT user_id) AS buyers, count(*) AS purchases, sum(coalesce(action_value, 0)) AS value
    FROM ev JOIN people USING (user_id)
    WHERE event_type = 'purchase' AND ts >= first_ts
    GROUP BY ALL
)
SELECT cohort_week, campaign_id, week,
       (SELECT count(*) FROM people p WHERE p.cohort_week = w.cohort_week AND p.campaign_id IS NOT DISTINCT FROM w.campaign_id) AS users,
       buyers, purchases, value, sum(value) OVER (PARTITION BY cohort_week, campaign_id ORDER BY week) AS value_to_date
FROM weeks w
