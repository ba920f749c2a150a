-- uses: prepared_users, prepared_orders
WITH window_orders AS (
    SELECT member.user_id, bonus_group, paid
    FROM prepared_users member
    LEFT JOIN prepared_orders placed
           ON placed.user_id = member.user_id AND order_ts >= registered AND order_ts < registered + 21
    WHERE bonus_group IN ('control', 'test') AND channel = 'short_video'
      AND registered + 21 <= (SELECT max(order_ts) FROM market_orders)
),
members AS (SELECT bonus_group, sum(paid) AS spent FROM window_orders GROUP BY user_id, bonus_group),
observations (metric, ab_group, x) AS (
    SELECT 'aov', bonus_group, paid FROM window_orders
    UNION ALL SELECT 'conversion', bonus_group, (spent IS NOT NULL)::INTEGER FROM members
    UNION ALL SELECT 'arpu', bonus_group, coalesce(spent, 0) FROM members
    UNION ALL SELECT 'arppu', bonus_group, spent FROM members
    UNION ALL SELECT unnest(['conversion', 'arpu', 'arppu', 'aov']), NULL, NULL
)
SELECT *, metric = 'conversion' AS is_rate FROM observations
