WITH clicks AS (
    SELECT user_id, event_id, any_value(ts) AS ts, any_value(ad_id) AS ad_id, any_value(cost) AS cost FROM ad_events
    WHERE lower(trim(event_type)) = 'click' AND user_id IS NOT NULL GROUP BY user_id, event_id
),
placed AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS n FROM clicks),
fives AS (
    SELECT a.user_id, a.n AS first, b.n AS last FROM placed a JOIN placed b ON a.user_id = b.user_id AND b.n = a.n + 4
    WHERE b.ts - a.ts <= INTERVAL 24 HOUR
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY first) AS burst FROM (
        SELECT *, CASE WHEN lag(last) OVER (PARTITION BY user_id ORDER BY first) >= first THEN 0 ELSE 1 END AS opens FROM fives
    )
),
bursts AS (SELECT user_id, burst, min(first) AS first, max(last) AS last FROM numbered GROUP BY user_id, burst)
SELECT b.user_id, min(ts) AS first_click, max(ts) AS last_click, count(*) AS clicks, count(DISTINCT ad_id) AS ads, coalesce(sum(cost), 0) AS cost
FROM bursts b JOIN placed p ON p.user_id = b.user_id AND p.n BETWEEN b.first AND b.last GROUP BY b.user_id, b.burst
