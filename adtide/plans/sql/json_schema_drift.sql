WITH l AS (
    SELECT path, regexp_replace(line, '\r$', '') AS line,
           CASE WHEN starts_with(split_part(path, '/', 1), 'snapshot=') OR starts_with(split_part(path, '/', 1), 'snapshot_date=')
                THEN substr(split_part(path, '/', 1), strpos(split_part(path, '/', 1), '=') + 1) END AS snapshot
    FROM report_lines
),
o AS (
    SELECT path, snapshot, line FROM l WHERE json_valid(line) AND json_type(line) = 'OBJECT'
),
k AS (
    SELECT path, snapshot, unnest(json_keys(line)) AS key FROM o
)
SELECT snapshot, key,
       CASE WHEN key = 'unique_inline_link_click_ctr' THEN 'unique_inline_link_clicks_ctr' END AS alias_of,
       count(*)::BIGINT AS lines, count(DISTINCT path)::BIGINT AS files
FROM k
WHERE key NOT IN ('account_id', 'account_name', 'action_values', 'actions', 'ad_id', 'ad_name', 'adset_id',
    'adset_name', 'app_store_clicks', 'buying_type', 'call_to_action_clicks', 'campaign_id', 'campaign_name',
    'clicks', 'date_start', 'date_stop', 'deeplink_clicks', 'frequency', 'impressions', 'impression_device',
    'inline_link_clicks', 'inline_post_engagement', 'newsfeed_avg_position', 'newsfeed_clicks',
    'newsfeed_impressions', 'objective', 'placement', 'place_page_name', 'reach', 'relevance_score',
    'social_clicks', 'social_impressions', 'social_reach', 'social_spend', 'spend', 'total_action_value',
    'total_actions', 'total_unique_actions', 'unique_actions', 'unique_clicks', 'unique_ctr',
    'unique_impressions', 'unique_inline_link_clicks', 'unique_inline_link_clicks_ctr', 'unique_link_clicks_ctr',
    'unique_social_clicks', 'unique_social_impressions', 'website_clicks')
GROUP BY ALL
