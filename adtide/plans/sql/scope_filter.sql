WITH ev AS (
    SELECT event_id, any_value(ad_id) AS ad_id, lower(trim(any_value(event_type))) AS event_type,
           strftime(any_value(ts), '%Y-%m-%d') AS dt
    FROM ad_events GROUP BY event_id
),
cat AS (
    SELECT ad_id, account_id FROM ad_catalog
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY updated_at DESC) = 1
)
SELECT ev.event_id, cat.account_id, ev.ad_id, ev.event_type, ev.dt
FROM ev JOIN cat ON ev.ad_id = cat.ad_id
WHERE cat.account_id IN (SELECT account_id FROM ad_accounts WHERE account_status = 1)
  AND ev.dt BETWEEN '2026-03-15' AND '2026-03-15'
