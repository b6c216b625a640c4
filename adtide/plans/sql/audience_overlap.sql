WITH ads AS (SELECT ad_id, arg_max(campaign_id, updated_at) AS campaign_id FROM ad_catalog GROUP BY ad_id),
reached AS (
    SELECT DISTINCT user_id, campaign_id FROM ad_events JOIN ads USING (ad_id)
    WHERE lower(trim(event_type, E' \t\r\n')) = 'impression' AND user_id IS NOT NULL
),
sizes AS (SELECT campaign_id, count(*) AS users FROM reached GROUP BY campaign_id),
pairs AS (
    SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared
    FROM reached a JOIN reached b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id
    GROUP BY ALL
)
SELECT campaign_a, campaign_b, a.users AS users_a, b.users AS users_b, shared, shared / least(a.users, b.users) AS overlap
FROM pairs JOIN sizes a ON a.campaign_id = campaign_a JOIN sizes b ON b.campaign_id = campaign_b
