-- uses: decided_items
WITH lists AS (
    SELECT recommendation, stock_code FROM decided_items
    UNION ALL
    SELECT 'both_lists', stock_code FROM decided_items WHERE recommendation IN ('delist', 'check_status')
    UNION ALL SELECT 'both_lists', NULL
),
touched AS (
    SELECT recommendation, count(DISTINCT invoice) AS invoices
    FROM lists LEFT JOIN main_sales USING (stock_code) GROUP BY ALL
)
SELECT recommendation, count(stock_code) AS item_count, coalesce(fsum(item_points), 0) AS item_percent,
       coalesce(fsum(revenue), 0) AS revenue, coalesce(fsum(revenue_points), 0) AS revenue_percent,
       invoices AS orders,
       100 * invoices / (SELECT greatest(count(DISTINCT invoice), 1) FROM main_sales) AS order_percent
FROM lists LEFT JOIN item_features USING (stock_code) JOIN touched USING (recommendation)
GROUP BY recommendation, invoices
