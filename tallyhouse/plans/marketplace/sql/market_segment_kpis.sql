-- uses: user_segments, prepared_orders
WITH members AS (FROM user_segments UNION ALL SELECT user_id, 'all', 'all' FROM prepared_users),
totals AS (
    SELECT dimension, dimension_value, count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (order_id IS NOT NULL) AS buyers, count(order_id) AS orders,
           coalesce(sum(paid), 0)::DOUBLE AS revenue
    FROM members LEFT JOIN prepared_orders USING (user_id)
    GROUP BY ALL
    UNION ALL
    SELECT 'category', category, (SELECT count(*) FROM market_users), count(DISTINCT user_id), count(*),
           sum(paid)
    FROM prepared_orders JOIN market_users USING (user_id)
    WHERE category IS NOT NULL
    GROUP BY category
)
SELECT *, buyers / users AS conversion, revenue / nullif(orders, 0) AS aov, revenue / users AS arpu,
       revenue / nullif(buyers, 0) AS arppu
FROM totals
