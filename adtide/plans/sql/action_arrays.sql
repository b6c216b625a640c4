WITH ev AS (
    SELECT event_id, any_value(ts) AS ts, any_value(user_id) AS user_id, any_value(ad_id) AS ad_id,
           lower(trim(any_value(event_type))) AS event_type, any_value(device) AS device,
           any_value(placement) AS placement, any_value(action_value) AS action_value,
           strftime(any_value(ts), '%Y-%m-%d') AS dt
    FROM ad_events GROUP BY event_id
),
conv AS (
    SELECT * FROM ev
    WHERE event_type IN ('purchase', 'add_to_cart', 'signup', 'lead', 'app_install') AND user_id IS NOT NULL
),
clk AS (
    SELECT * FROM ev WHERE event_type = 'click' AND ad_id IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY event_id DESC) = 1
),
imp AS (
    SELECT * FROM ev WHERE event_type = 'impression' AND ad_id IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY event_id DESC) = 1
),
lc AS (
    SELECT c.event_id, k.event_id AS t_id, k.ts AS t_ts, k.ad_id, k.device, k.placement, k.dt
    FROM conv c ASOF JOIN clk k ON c.user_id = k.user_id AND c.ts > k.ts
    WHERE c.ts - k.ts <= INTERVAL 28 DAY
),
lv AS (
    SELECT c.event_id, k.event_id AS t_id, k.ts AS t_ts, k.ad_id, k.device, k.placement, k.dt
    FROM conv c ASOF JOIN imp k ON c.user_id = k.user_id AND c.ts > k.ts
    WHERE c.ts - k.ts <= INTERVAL 28 DAY
),
cred AS (
    SELECT c.event_id, c.user_id, c.event_type AS action_type, c.action_value, c.ts,
           CASE WHEN lc.t_id IS NOT NULL THEN 'click' WHEN lv.t_id IS NOT NULL THEN 'view' END AS touch_type,
           coalesce(lc.t_id, lv.t_id) AS touch_event_id,
           CASE WHEN lc.t_id IS NOT NULL THEN lc.ad_id ELSE lv.ad_id END AS ad_id,
           CASE WHEN lc.t_id IS NOT NULL THEN lc.device ELSE lv.device END AS impression_device,
           CASE WHEN lc.t_id IS NOT NULL THEN lc.placement ELSE lv.placement END AS placement,
           CASE WHEN lc.t_id IS NOT NULL THEN lc.dt ELSE lv.dt END AS touch_dt,
           (epoch_us(c.ts) - epoch_us(CASE WHEN lc.t_id IS NOT NULL THEN lc.t_ts ELSE lv.t_ts END)) / 1e6 AS lag_seconds
    FROM conv c LEFT JOIN lc USING (event_id) LEFT JOIN lv USING (event_id)
),
cat AS (
    SELECT * FROM ad_catalog QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY updated_at DESC) = 1
),
kept AS (
    SELECT * FROM cred
    WHERE touch_type IS NOT NULL AND ad_id IN (
        SELECT ad_id FROM cat
        WHERE effective_status IN ('ACTIVE', 'PAUSED', 'DELETED', 'ARCHIVED', 'CAMPAIGN_PAUSED', 'ADSET_PAUSED'))
),
per_type AS (
    SELECT touch_dt AS dt, ad_id, impression_device, placement, action_type,
           count(*) AS n_value, count(DISTINCT user_id) AS u_value, sum(action_value) AS s_value,
           count(action_value) AS valued,
           count(*) FILTER (WHERE touch_type = 'click' AND lag_seconds <= 86400) AS "n_1d_click",
           count(*) FILTER (WHERE touch_type = 'click' AND lag_seconds <= 604800) AS "n_7d_click",
           count(*) FILTER (WHERE touch_type = 'click' AND lag_seconds <= 2419200) AS "n_28d_click",
           count(*) FILTER (WHERE touch_type = 'view' AND lag_seconds <= 86400) AS "n_1d_view",
           count(*) FILTER (WHERE touch_type = 'view' AND lag_seconds <= 604800) AS "n_7d_view",
           count(*) FILTER (WHERE touch_type = 'view' AND lag_seconds <= 2419200) AS "n_28d_view",
           count(DISTINCT user_id) FILTER (WHERE touch_type = 'click' AND lag_seconds <= 86400) AS "u_1d_click",
           count(DISTINCT user_id) FILTER (WHERE touch_type = 'click' AND lag_seconds <= 604800) AS "u_7d_click",
           count(DISTINCT user_id) FILTER (WHERE touch_type = 'click' AND lag_seconds <= 2419200) AS "u_28d_click",
           count(DISTINCT user_id) FILTER (WHERE touch_type = 'view' AND lag_seconds <= 86400) AS "u_1d_view",
           count(DISTINCT user_id) FILTER (WHERE touch_type = 'view' AND lag_seconds <= 604800) AS "u_7d_view",
           count(DISTINCT user_id) FILTER (WHERE touch_type = 'view' AND lag_seconds <= 2419200) AS "u_28d_view",
           sum(action_value) FILTER (WHERE touch_type = 'click' AND lag_seconds <= 86400) AS "s_1d_click",
           sum(action_value) FILTER (WHERE touch_type = 'click' AND lag_seconds <= 604800) AS "s_7d_click",
           sum(action_value) FILTER (WHERE touch_type = 'click' AND lag_seconds <= 2419200) AS "s_28d_click",
           sum(action_value) FILTER (WHERE touch_type = 'view' AND lag_seconds <= 86400) AS "s_1d_view",
           sum(action_value) FILTER (WHERE touch_type = 'view' AND lag_seconds <= 604800) AS "s_7d_view",
           sum(action_value) FILTER (WHERE touch_type = 'view' AND lag_seconds <= 2419200) AS "s_28d_view"
    FROM kept GROUP BY ALL
)
SELECT dt, ad_id, impression_device, placement,
       list(struct_pack(action_type := action_type, value := CAST(n_value AS INTEGER), "1d_click" := CAST("n_1d_click" AS INTEGER), "7d_click" := CAST("n_7d_click" AS INTEGER), "28d_click" := CAST("n_28d_click" AS INTEGER), "1d_view" := CAST("n_1d_view" AS INTEGER), "7d_view" := CAST("n_7d_view" AS INTEGER), "28d_view" := CAST("n_28d_view" AS INTEGER)) ORDER BY action_type) AS actions,
       list(struct_pack(action_type := action_type, value := CAST(s_value AS DOUBLE), "1d_click" := CAST("s_1d_click" AS DOUBLE), "7d_click" := CAST("s_7d_click" AS DOUBLE), "28d_click" := CAST("s_28d_click" AS DOUBLE), "1d_view" := CAST("s_1d_view" AS DOUBLE), "7d_view" := CAST("s_7d_view" AS DOUBLE), "28d_view" := CAST("s_28d_view" AS DOUBLE)) ORDER BY action_type) FILTER (WHERE valued > 0) AS action_values,
       list(struct_pack(action_type := action_type, value := CAST(u_value AS INTEGER), "1d_click" := CAST("u_1d_click" AS INTEGER), "7d_click" := CAST("u_7d_click" AS INTEGER), "28d_click" := CAST("u_28d_click" AS INTEGER), "1d_view" := CAST("u_1d_view" AS INTEGER), "7d_view" := CAST("u_7d_view" AS INTEGER), "28d_view" := CAST("u_28d_view" AS INTEGER)) ORDER BY action_type) AS unique_actions
FROM per_type GROUP BY ALL
