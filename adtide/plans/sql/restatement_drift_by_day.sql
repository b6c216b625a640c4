WITH g AS (
    SELECT snapshot, dt, count(*)::BIGINT AS rows,
           sum(CASE WHEN regexp_full_match(trim(impressions), '[-+]?[0-9]+') THEN TRY_CAST(trim(impressions) AS BIGINT) END)::BIGINT AS impressions,
           sum(spend)::DOUBLE AS spend
    FROM insights GROUP BY 1, 2
)
SELECT snapshot, dt, date_diff('day', TRY_CAST(dt AS DATE), TRY_CAST(snapshot AS DATE))::INTEGER AS age_days,
       rows, impressions, spend,
       lag(snapshot) OVER (PARTITION BY dt ORDER BY snapshot) AS prev_snapshot,
       impressions - lag(impressions) OVER (PARTITION BY dt ORDER BY snapshot) AS impressions_delta
FROM g
