-- uses: item_features, stable_pairs
SELECT *, stock_code IN (SELECT c_item FROM stable_pairs) AS has_companion,
       item_group = 'CZ' AND orders <= 12 AND customers + anonymous_orders <= 10 AS is_weak,
       CASE WHEN is_new THEN 'watch_new'
            WHEN is_seasonal THEN 'keep_seasonal'
            WHEN is_stopped THEN if(abc = 'C', 'check_status', 'check_stock')
            WHEN is_weak THEN if(stock_code IN (SELECT c_item FROM stable_pairs), 'manual_review', 'delist')
            ELSE 'keep' END AS recommendation
FROM item_features
