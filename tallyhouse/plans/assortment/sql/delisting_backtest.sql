-- uses: main_abc, sales_known_a_year_earlier as what_if_sales, regrouped_items
WITH advised AS (
    SELECT stock_code, item_points, revenue_points,
           CASE WHEN min(sale_month) >= '2010-06-01' THEN NULL
                WHEN max(sale_month) <= '2010-05-01' THEN if(abc = 'C', 'check_status', NULL)
                WHEN item_group = 'CZ' AND count(DISTINCT invoice) <= 12
                     AND count(DISTINCT customer_id)
                         + count(DISTINCT invoice) FILTER (customer_id IS NULL) <= 10
                    THEN 'delist' END AS advice
    FROM regrouped_items JOIN what_if_sales USING (stock_code)
    GROUP BY stock_code, item_points, revenue_points, abc, item_group
)
SELECT list_name, count(advice) AS item_count, coalesce(fsum(item_points), 0) AS item_percent,
       coalesce(fsum(revenue_points), 0) AS revenue_percent,
       100 * count(abc) / nullif(item_count, 0) AS survival_percent,
       coalesce(100 * fsum(revenue_share), 0) AS next_revenue_percent,
       count(*) FILTER (abc = 'A') AS next_a, count(*) FILTER (abc = 'B') AS next_b,
       count(*) FILTER (abc = 'C') AS next_c, item_count - count(abc) AS next_not_sold
FROM unnest(['delist', 'check_status', 'both_lists']) lists(list_name)
LEFT JOIN advised ON advice IS NOT NULL AND list_name IN (advice, 'both_lists')
LEFT JOIN main_abc USING (stock_code)
GROUP BY list_name
