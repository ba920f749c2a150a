-- uses: basket_pairs
SELECT *, customers + anonymous_orders AS buyers
FROM basket_pairs
WHERE joint_orders >= 5 AND confidence >= 0.5 AND buyers >= 3
