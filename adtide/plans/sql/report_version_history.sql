WITH held AS (
    SELECT * EXCLUDE (snapshot), snapshot, count(*) AS copies FROM insights GROUP BY ALL
),
deliveries AS (
    SELECT dt, snapshot, row_number() OVER d AS number, lead(snapshot) OVER d AS next
    FROM (SELECT DISTINCT dt, snapshot FROM insights) WINDOW d AS (PARTITION BY dt ORDER BY snapshot)
),
runs AS (
    SELECT held.*, number, next,
           number - row_number() OVER (PARTITION BY held.dt, copies,
    account_id, account_name, action_values, actions, ad_id, ad_name, adset_id, adset_name, app_store_clicks,
    buying_type, call_to_action_clicks, campaign_id, campaign_name, clicks, date_start, date_stop,
    deeplink_clicks, frequency, impressions, impression_device, inline_link_clicks, inline_post_engagement,
    newsfeed_avg_position, newsfeed_clicks, newsfeed_impressions, objective, placement, place_page_name, reach,
    relevance_score, social_clicks, social_impressions, social_reach, social_spend, spend, total_action_value,
    total_actions, total_unique_actions, unique_actions, unique_clicks, unique_ctr, unique_impressions,
    unique_inline_link_clicks, unique_inline_link_clicks_ctr, unique_link_clicks_ctr, unique_social_clicks,
    unique_social_impressions, website_clicks
               ORDER BY number) AS run
    FROM held JOIN deliveries ON held.dt = deliveries.dt AND held.snapshot = deliveries.snapshot
)
SELECT * EXCLUDE (run) FROM (
    SELECT * EXCLUDE (snapshot, number, next), min(snapshot) AS valid_from, arg_max_null(next, number) AS valid_to
    FROM runs GROUP BY ALL
)
