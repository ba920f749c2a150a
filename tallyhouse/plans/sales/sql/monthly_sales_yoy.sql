-- uses: kept_lines, main_months
WITH totals AS (
    SELECT sale_month, sum(amount)::DOUBLE AS amount, count(DISTINCT invoice) AS invoices
    FROM kept_lines GROUP BY ALL
)
SELECT m.sale_month, coalesce(now.amount, 0) AS revenue, coalesce(now.invoices, 0) AS orders,
       coalesce(before.amount, 0) AS previous_revenue, coalesce(before.invoices, 0) AS previous_orders,
       revenue / before.amount - 1 AS revenue_growth
FROM main_months m
LEFT JOIN totals now ON now.sale_month = m.sale_month
LEFT JOIN totals before ON before.sale_month = m.sale_month - INTERVAL 1 YEAR
