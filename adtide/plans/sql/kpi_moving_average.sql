WITH ev AS (
    SELECT event_id, any_value(ad_id) AS ad_id, lower(trim(any_value(event_type))) AS event_type,
           CAST(any_value(ts) AS DATE) AS d
    FROM ad_events GROUP BY event_id
),
cat AS (
    SELECT * FROM ad_catalog QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY updated_at DESC) = 1
),
daily AS (
    SELECT ev.ad_id, ev.d,
           count(*) FILTER (WHERE event_type = 'impression') AS imps,
           count(*) FILTER (WHERE event_type = 'click') AS clks
    FROM ev JOIN cat ON ev.ad_id = cat.ad_id
    WHERE ev.event_type IN ('impression', 'click')
      AND cat.effective_status IN ('ACTIVE', 'PAUSED', 'DELETED', 'ARCHIVED', 'CAMPAIGN_PAUSED', 'ADSET_PAUSED')
    GROUP BY 1, 2
)
SELECT a.ad_id, strftime(a.d, '%Y-%m-%d') AS dt,
       sum(b.imps)::BIGINT AS impressions_7d, sum(b.clks)::BIGINT AS clicks_7d,
       CASE WHEN sum(b.imps) = 0 THEN NULL ELSE sum(b.clks)::DOUBLE / sum(b.imps) END AS ctr_7d,
       count(*)::INTEGER AS days_active_7d
FROM daily a JOIN daily b ON a.ad_id = b.ad_id AND b.d BETWEEN a.d - INTERVAL 6 DAY AND a.d
GROUP BY a.ad_id, a.d
