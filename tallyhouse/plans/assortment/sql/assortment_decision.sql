-- uses: decided_items
SELECT stock_code, item_group, revenue, units, orders, customers, anonymous_orders, active_months,
       avg_price, is_new, is_stopped, is_seasonal, has_companion, recommendation
FROM decided_items
