WITH ev AS (
    SELECT event_id, any_value(ad_id) AS ad_id, lower(trim(any_value(event_type))) AS event_type,
           CAST(any_value(ts) AS DATE) AS d
    FROM ad_events GROUP BY event_id
),
t AS (
    SELECT d, ad_id, count(*)::BIGINT AS touches
    FROM ev WHERE event_type IN ('impression', 'click') AND ad_id IS NOT NULL GROUP BY 1, 2
),
s AS (
    SELECT t.d, t.ad_id, t.touches, arg_max(c.effective_status, c.updated_at) AS effective_status
    FROM t LEFT JOIN ad_catalog c ON c.ad_id = t.ad_id AND c.updated_at < CAST(t.d + INTERVAL 1 DAY AS TIMESTAMP)
    GROUP BY 1, 2, 3
)
SELECT strftime(d, '%Y-%m-%d') AS dt, ad_id, touches, effective_status,
       coalesce(effective_status IN ('ACTIVE', 'PAUSED', 'DELETED', 'ARCHIVED', 'CAMPAIGN_PAUSED', 'ADSET_PAUSED'), false) AS kept
FROM s
