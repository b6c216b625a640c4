SELECT i.snapshot, i.dt, i.ad_id, i.impression_device, i.placement, count(*)::BIGINT AS rows,
       count(DISTINCT CAST(i AS VARCHAR))::BIGINT AS versions,
       CASE WHEN count(DISTINCT CAST(i AS VARCHAR)) = 1 THEN 'copies' ELSE 'conflict' END AS kind
FROM insights i
GROUP BY i.snapshot, i.dt, i.ad_id, i.impression_device, i.placement
HAVING count(*) > 1
