WITH v AS (
    SELECT ad_id, count(DISTINCT updated_at)::BIGINT AS versions, min(updated_at) AS first_seen_at
    FROM ad_catalog GROUP BY ad_id
),
cat AS (
    SELECT * FROM ad_catalog QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY updated_at DESC) = 1
)
SELECT c.ad_id, c.adset_id, c.campaign_id, c.account_id, c.ad_name, c.adset_name, c.campaign_name, c.objective,
       c.buying_type, c.effective_status, c.updated_at, v.versions, v.first_seen_at
FROM cat c JOIN v USING (ad_id)
