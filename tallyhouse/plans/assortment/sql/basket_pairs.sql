-- uses: main_abc
WITH bought AS (
    SELECT invoice, stock_code, abc, min(customer_id) AS buyer,
           count(*) OVER (PARTITION BY stock_code) AS item_orders
    FROM main_sales JOIN main_abc USING (stock_code)
    GROUP BY invoice, stock_code, abc
)
SELECT c.stock_code AS c_item, a.stock_code AS a_item, count(*) AS joint_orders,
       count(DISTINCT c.buyer) AS customers, count(*) - count(c.buyer) AS anonymous_orders,
       joint_orders / c.item_orders AS confidence,
       confidence / a.item_orders * (SELECT count(DISTINCT invoice) FROM main_sales) AS lift
FROM bought c JOIN bought a USING (invoice)
WHERE c.abc = 'C' AND a.abc = 'A'
GROUP BY c.stock_code, a.stock_code, c.item_orders, a.item_orders
