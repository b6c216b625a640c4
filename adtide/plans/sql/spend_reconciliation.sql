WITH chosen AS (
    SELECT dt, max(snapshot) AS snapshot FROM insights WHERE snapshot <= '2026-03-31' GROUP BY dt
),
rep AS (
    SELECT i.dt, i.account_id, sum(i.spend)::DOUBLE AS report_spend
    FROM insights i JOIN chosen c ON i.dt = c.dt AND i.snapshot = c.snapshot
    GROUP BY 1, 2
),
ev AS (
    SELECT event_id, any_value(ad_id) AS ad_id, lower(trim(any_value(event_type))) AS event_type,
           strftime(any_value(ts), '%Y-%m-%d') AS dt, any_value(cost) AS cost
    FROM ad_events GROUP BY event_id
),
cat AS (
    SELECT * FROM ad_catalog QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY updated_at DESC) = 1
),
evs AS (
    SELECT ev.dt, CAST(cat.account_id AS VARCHAR) AS account_id, coalesce(sum(ev.cost), 0)::DOUBLE AS event_spend
    FROM ev JOIN cat ON ev.ad_id = cat.ad_id
    WHERE ev.event_type IN ('impression', 'click')
      AND cat.effective_status IN ('ACTIVE', 'PAUSED', 'DELETED', 'ARCHIVED', 'CAMPAIGN_PAUSED', 'ADSET_PAUSED')
    GROUP BY 1, 2
)
SELECT coalesce(rep.dt, evs.dt) AS dt, coalesce(rep.account_id, evs.account_id) AS account_id,
       rep.report_spend, evs.event_spend, rep.report_spend - evs.event_spend AS difference
FROM rep FULL JOIN evs ON rep.dt = evs.dt AND rep.account_id = evs.account_id
