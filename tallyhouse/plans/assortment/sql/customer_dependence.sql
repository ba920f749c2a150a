-- uses: main_abc
WITH best AS (
    SELECT stock_code, customer_id AS top_customer, sum(amount) AS spent
    FROM main_sales WHERE customer_id IS NOT NULL GROUP BY stock_code, customer_id
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY spent DESC, customer_id) = 1
)
SELECT stock_code, abc, revenue, top_customer, coalesce(spent, 0) / revenue AS top_share,
       sum(if(customer_id IS NULL, amount, 0)) / revenue AS anonymous_share,
       2 * coalesce(spent, 0) >= sum(amount) AS is_dependent, top_customer IS NULL AS no_known_customer
FROM main_abc JOIN main_sales USING (stock_code) LEFT JOIN best USING (stock_code)
GROUP BY stock_code, abc, revenue, top_customer, spent
