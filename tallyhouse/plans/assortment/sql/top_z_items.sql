-- uses: item_features
SELECT reason AS scope,
       (row_number() OVER (PARTITION BY reason ORDER BY revenue_rank))::INTEGER AS position,
       stock_code, item_name, revenue, revenue_points AS revenue_percent
FROM item_features
WHERE xyz = 'Z'
QUALIFY position <= 3
