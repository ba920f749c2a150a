-- uses: decided_items
SELECT row_number() OVER (ORDER BY revenue, stock_code) AS position, stock_code, item_name, abc, xyz,
       item_group, revenue, round(revenue_points::DECIMAL(18, 12), 4)::DOUBLE AS revenue_percent, units,
       orders, customers, anonymous_orders, active_months, last_sale, recommendation,
       customers = 0 AS anonymous_only,
       coalesce(round(yoy_corr, 12) >= 0.6, false) AS unproven_seasonality
FROM decided_items
WHERE recommendation IN ('delist', 'check_status')
