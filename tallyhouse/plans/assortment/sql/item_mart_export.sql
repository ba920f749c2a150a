-- uses: decided_items, holdout_items, customer_dependence
SELECT stock_code, item_name, abc, xyz, item_group, recommendation,
       recommendation = 'delist' AS is_candidate, revenue, previous_revenue,
       coalesce(earned, 0) AS holdout_revenue, units, orders, customers, active_months, cv, avg_price,
       revenue_rank, 100 * cum_item_share AS cum_item_percent,
       100 * cum_revenue_share AS cum_revenue_percent, is_new, is_seasonal, is_stopped, is_dependent,
       count(*) OVER (PARTITION BY left(stock_code, 5)) > 1 AS in_family, previous_abc, first_sale,
       last_sale
FROM decided_items
JOIN (SELECT stock_code, is_dependent FROM customer_dependence) USING (stock_code)
LEFT JOIN holdout_items USING (stock_code)
