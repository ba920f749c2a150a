-- uses: decided_items
SELECT stock_code, previous_abc,
       row_number() OVER (peers ORDER BY previous_revenue DESC, stock_code) AS position,
       previous_revenue, revenue, last_sale, has_companion, count(*) OVER peers AS class_items,
       fsum(previous_revenue) OVER peers AS class_previous_revenue,
       fsum(revenue) OVER peers AS class_revenue
FROM decided_items
WHERE recommendation = 'check_status'
WINDOW peers AS (PARTITION BY previous_abc)
