-- uses: main_abc, xyz_classes, item_lifecycle, item_seasonality, canonical_names
WITH totals AS (
    SELECT stock_code, sum(quantity)::BIGINT AS units, count(DISTINCT customer_id) AS customers,
           count(DISTINCT invoice) FILTER (customer_id IS NULL) AS anonymous_orders
    FROM main_sales GROUP BY ALL
)
SELECT *, abc || xyz AS item_group, revenue / units AS avg_price,
       100 / count(*) OVER () AS item_points, 100 * revenue_share AS revenue_points,
       CASE WHEN is_new THEN 'new' WHEN is_stopped THEN 'stopped' WHEN is_seasonal THEN 'seasonal'
            ELSE 'unexplained' END AS reason
FROM totals
JOIN main_abc USING (stock_code)
JOIN xyz_classes USING (stock_code)
JOIN item_lifecycle USING (stock_code)
JOIN item_seasonality USING (stock_code)
JOIN canonical_names USING (stock_code)
