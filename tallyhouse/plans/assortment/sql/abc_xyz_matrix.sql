-- uses: item_features
WITH cells AS (
    SELECT * REPLACE (unnest([xyz, 'all']) AS xyz)
    FROM (SELECT * REPLACE (unnest([abc, 'all']) AS abc) FROM item_features)
),
reach AS (
    SELECT abc, xyz, count(DISTINCT invoice) AS invoices, count(DISTINCT customer_id) AS buyers
    FROM cells JOIN main_sales USING (stock_code) GROUP BY ALL
)
SELECT abc, xyz, count(*) AS item_count, fsum(item_points) AS item_percent, fsum(revenue) AS revenue,
       fsum(revenue_points) AS revenue_percent, sum(units)::BIGINT AS units, invoices AS orders,
       buyers AS customers, median(active_months) AS median_active_months,
       median(avg_price) AS median_price, count(*) FILTER (is_new) AS new_items,
       count(*) FILTER (is_stopped) AS stopped_items, count(*) FILTER (is_seasonal) AS seasonal_items
FROM cells JOIN reach USING (abc, xyz)
GROUP BY abc, xyz, invoices, buyers
