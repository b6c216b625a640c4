WITH used AS (
    SELECT DISTINCT * FROM insights QUALIFY snapshot = max(snapshot) OVER (PARTITION BY dt)
)
SELECT dt[1:7] AS month, campaign_id,
       sum(CASE WHEN regexp_full_match(trim(impressions), '[-+]?[0-9]+') THEN trim(impressions)::BIGINT ELSE 0 END)::BIGINT AS impressions,
       sum(CASE WHEN regexp_full_match(trim(clicks), '[-+]?[0-9]+') THEN trim(clicks)::BIGINT ELSE 0 END)::BIGINT AS clicks,
       sum(CASE WHEN regexp_full_match(trim(total_actions), '[-+]?[0-9]+') THEN trim(total_actions)::BIGINT ELSE 0 END)::BIGINT AS total_actions,
       coalesce(sum(spend), 0) AS spend, max(snapshot) AS newest_snapshot
FROM used GROUP BY ALL
