WITH a AS (
    SELECT snapshot, dt, ad_id, impression_device, placement, 'actions' AS measure, unnest(actions) AS e FROM insights
    UNION ALL
    SELECT snapshot, dt, ad_id, impression_device, placement, 'unique_actions', unnest(unique_actions) FROM insights
    UNION ALL
    SELECT snapshot, dt, ad_id, impression_device, placement, 'action_values', unnest(action_values) FROM insights
)
SELECT snapshot, dt, ad_id, impression_device, placement, measure, e.action_type AS action_type,
       CAST(e.value AS DOUBLE) AS value, CAST(e."1d_click" AS DOUBLE) AS "1d_click",
       CAST(e."7d_click" AS DOUBLE) AS "7d_click", CAST(e."28d_click" AS DOUBLE) AS "28d_click",
       CAST(e."1d_view" AS DOUBLE) AS "1d_view", CAST(e."7d_view" AS DOUBLE) AS "7d_view",
       CAST(e."28d_view" AS DOUBLE) AS "28d_view"
FROM a
