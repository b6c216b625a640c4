SELECT event_id, any_value(ts) AS ts, any_value(received_at) AS received_at, any_value(user_id) AS user_id,
       any_value(ad_id) AS ad_id, lower(trim(any_value(event_type))) AS event_type, any_value(device) AS device,
       any_value(placement) AS placement, any_value(feed_position) AS feed_position,
       any_value(click_target) AS click_target, any_value(social) AS social, any_value(cost) AS cost,
       any_value(action_value) AS action_value
FROM ad_events
GROUP BY event_id
