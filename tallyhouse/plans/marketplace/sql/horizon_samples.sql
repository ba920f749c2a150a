-- uses: prepared_users, prepared_orders
SELECT metric, false AS is_rate, bonus_group AS ab_group, coalesce(sum(paid), 0) AS x, count(paid) > 0 AS bought
FROM (SELECT *, unnest([21, 60, 90]) AS metric FROM prepared_users) member
LEFT JOIN prepared_orders placed
       ON placed.user_id = member.user_id AND order_ts >= registered AND order_ts < registered + metric
WHERE bonus_group IN ('control', 'test') AND channel = 'short_video'
  AND registered + 90 <= (SELECT max(order_ts) FROM market_orders)
GROUP BY metric, member.user_id, bonus_group
UNION ALL SELECT unnest([21, 60, 90]), false, NULL, NULL, NULL
