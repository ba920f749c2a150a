SELECT user_id, count(*) FILTER (ab_group = 'control') AS control_events,
       count(*) FILTER (ab_group = 'test') AS test_events,
       min(event_ts) FILTER (ab_group = 'control') AS first_control_ts,
       min(event_ts) FILTER (ab_group = 'test') AS first_test_ts
FROM product_events
GROUP BY user_id
HAVING control_events > 0 AND test_events > 0
