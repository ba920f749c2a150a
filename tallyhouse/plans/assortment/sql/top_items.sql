-- uses: item_features
SELECT scope, (row_number() OVER (PARTITION BY scope ORDER BY revenue_rank))::INTEGER AS position,
       stock_code, item_name, revenue, revenue_points AS revenue_percent
FROM (SELECT *, unnest(['all', abc]) AS scope FROM item_features)
QUALIFY position <= if(scope = 'all', 10, 3)
