-- uses: user_segments, prepared_orders
WITH outcomes AS (
    SELECT user_id, dimension, dimension_value AS own_value, (count(order_id) > 0)::INTEGER AS converted,
           coalesce(sum(paid), 0) AS spent
    FROM user_segments LEFT JOIN prepared_orders USING (user_id) GROUP BY ALL
),
compared AS (
    SELECT *, unnest([true, false]) AS is_rate
    FROM outcomes JOIN (SELECT DISTINCT dimension, dimension_value FROM user_segments) USING (dimension)
)
SELECT struct_pack(dimension, dimension_value) AS metric, is_rate,
       if(own_value = dimension_value, 'test', 'control') AS ab_group, if(is_rate, converted, spent) AS x
FROM compared
