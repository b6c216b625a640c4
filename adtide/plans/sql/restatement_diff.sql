WITH o AS (SELECT max(snapshot) AS s FROM insights WHERE snapshot < '2026-03-30'),
r AS (
    SELECT snapshot, dt, ad_id, impression_device, placement,
           CASE WHEN regexp_full_match(trim(impressions), '[-+]?[0-9]+') THEN TRY_CAST(trim(impressions) AS BIGINT) END AS imps,
           spend
    FROM insights
    WHERE snapshot = '2026-03-30' OR snapshot = (SELECT s FROM o)
),
both_dts AS (
    SELECT dt FROM r GROUP BY dt HAVING count(DISTINCT snapshot) = 2
),
g AS (
    SELECT snapshot = '2026-03-30' AS is_new, dt, ad_id, impression_device, placement,
           sum(imps)::BIGINT AS impressions, sum(spend)::DOUBLE AS spend
    FROM r WHERE dt IN (SELECT dt FROM both_dts) GROUP BY ALL
),
n AS (SELECT * FROM g WHERE is_new), ol AS (SELECT * FROM g WHERE NOT is_new)
SELECT coalesce(n.dt, ol.dt) AS dt, coalesce(n.ad_id, ol.ad_id) AS ad_id,
       coalesce(n.impression_device, ol.impression_device) AS impression_device,
       coalesce(n.placement, ol.placement) AS placement,
       ol.impressions AS old_impressions, n.impressions AS new_impressions,
       ol.spend AS old_spend, n.spend AS new_spend,
       CASE WHEN ol.dt IS NULL THEN 'added' WHEN n.dt IS NULL THEN 'removed'
            WHEN ol.impressions IS NOT DISTINCT FROM n.impressions AND ol.spend IS NOT DISTINCT FROM n.spend THEN 'same'
            ELSE 'changed' END AS change
FROM n FULL JOIN ol
  ON n.dt = ol.dt AND n.ad_id IS NOT DISTINCT FROM ol.ad_id
 AND n.impression_device IS NOT DISTINCT FROM ol.impression_device AND n.placement IS NOT DISTINCT FROM ol.placement
