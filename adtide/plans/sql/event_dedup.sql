SELECT event_id, lower(trim(any_value(event_type))) AS event_type, strftime(any_value(ts), '%Y-%m-%d') AS dt,
       count(*)::BIGINT AS copies, min(received_at) AS first_received_at
FROM ad_events
GROUP BY event_id
