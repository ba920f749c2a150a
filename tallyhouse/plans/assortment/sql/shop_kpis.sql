-- uses: main_abc
WITH order_totals AS (SELECT sum(amount)::DOUBLE AS paid FROM main_sales GROUP BY invoice),
items AS (SELECT *, count(*) OVER () AS n FROM main_abc)
SELECT count(DISTINCT stock_code) AS item_count, count(DISTINCT invoice) AS orders,
       count(DISTINCT customer_id) AS customers, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(amount), 0)::DOUBLE AS revenue,
       (SELECT avg(paid) FROM order_totals) AS mean_order,
       (SELECT median(paid) FROM order_totals) AS median_order,
       sum(if(customer_id IS NULL, amount, 0)) / sum(amount) AS anonymous_share,
       (SELECT coalesce(fsum(revenue_share), 0) FROM items WHERE revenue_rank <= 10) AS top10_share,
       (SELECT coalesce(fsum(revenue_share), 0) FROM items WHERE revenue_rank <= n // 100)
           AS top_percent_share,
       (SELECT coalesce(fsum(revenue_share), 0) FROM items WHERE n - revenue_rank < n // 2)
           AS bottom_half_share,
       (SELECT avg((items.revenue < 100)::INTEGER) FROM items) AS small_item_share
FROM main_sales
