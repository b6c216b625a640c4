WITH newest AS (
    SELECT dt, max(snapshot) AS snapshot FROM insights GROUP BY dt
), r AS (
    SELECT DISTINCT i.* FROM insights i JOIN newest n ON i.dt = n.dt AND i.snapshot = n.snapshot
), spent AS (
    SELECT campaign_id, coalesce(sum(spend), 0) AS spend FROM r GROUP BY campaign_id
), e AS (
    SELECT campaign_id, a.action_type AS action_type, a FROM (SELECT campaign_id, unnest(actions) AS a FROM r) WHERE a IS NOT NULL
    UNION ALL BY NAME
    SELECT campaign_id, v.action_type AS action_type, v FROM (SELECT campaign_id, unnest(action_values) AS v FROM r) WHERE v IS NOT NULL
), w AS (
    SELECT campaign_id, action_type, '1d_click' AS attribution_window, a."1d_click" AS n, v."1d_click" AS worth FROM e
    UNION ALL
    SELECT campaign_id, action_type, '7d_click' AS attribution_window, a."7d_click" AS n, v."7d_click" AS worth FROM e
    UNION ALL
    SELECT campaign_id, action_type, '28d_click' AS attribution_window, a."28d_click" AS n, v."28d_click" AS worth FROM e
    UNION ALL
    SELECT campaign_id, action_type, '1d_view' AS attribution_window, a."1d_view" AS n, v."1d_view" AS worth FROM e
    UNION ALL
    SELECT campaign_id, action_type, '7d_view' AS attribution_window, a."7d_view" AS n, v."7d_view" AS worth FROM e
    UNION ALL
    SELECT campaign_id, action_type, '28d_view' AS attribution_window, a."28d_view" AS n, v."28d_view" AS worth FROM e
), s AS (
    SELECT campaign_id, action_type, attribution_window, CAST(coalesce(sum(n), 0) AS BIGINT) AS actions, coalesce(sum(worth), 0) AS action_value
    FROM w GROUP BY ALL
)
SELECT s.campaign_id, action_type, attribution_window, spend, actions, action_value,
       spend / nullif(actions, 0) AS cost_per_action, action_value / nullif(spend, 0) AS return_on_spend
FROM s JOIN spent ON s.campaign_id IS NOT DISTINCT FROM spent.campaign_id
