WITH ev AS (
    SELECT event_id, any_value(ad_id) AS ad_id, lower(trim(any_value(event_type))) AS event_type,
           strftime(any_value(ts), '%Y-%m-%d') AS dt, any_value(cost) AS cost
    FROM ad_events GROUP BY event_id
),
cat AS (
    SELECT * FROM ad_catalog QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY updated_at DESC) = 1
),
daily AS (
    SELECT ev.dt, ev.ad_id, any_value(cat.ad_name) AS ad_name, coalesce(sum(ev.cost), 0)::DOUBLE AS spend,
           count(*) FILTER (WHERE ev.event_type = 'impression')::BIGINT AS impressions
    FROM ev JOIN cat ON ev.ad_id = cat.ad_id
    WHERE ev.event_type IN ('impression', 'click')
      AND cat.effective_status IN ('ACTIVE', 'PAUSED', 'DELETED', 'ARCHIVED', 'CAMPAIGN_PAUSED', 'ADSET_PAUSED')
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dt ORDER BY spend DESC, ad_id ASC)::INTEGER AS rank FROM daily
)
SELECT dt, rank, ad_id, ad_name, spend, impressions FROM ranked WHERE rank <= 10
