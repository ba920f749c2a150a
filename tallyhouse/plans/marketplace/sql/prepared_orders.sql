SELECT *, coalesce(total_price, 0)::DECIMAL(18, 2) AS paid,
       date_trunc('month', order_ts)::DATE AS order_month
FROM market_orders LEFT JOIN market_products USING (product_id)
