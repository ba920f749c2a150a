-- uses: item_month_demand
WITH year_before AS (
    SELECT stock_code, (sale_month + INTERVAL 1 YEAR)::DATE AS sale_month, sum(quantity) AS earlier
    FROM kept_lines WHERE period = 'previous' GROUP BY ALL
),
correlations AS (
    SELECT stock_code, nullif(corr(units, coalesce(earlier, 0)), 'nan') AS yoy_corr
    FROM item_month_demand LEFT JOIN year_before USING (stock_code, sale_month) GROUP BY ALL
)
SELECT stock_code, yoy_corr,
       count(DISTINCT invoice) FILTER (period = 'main') AS orders,
       count(DISTINCT invoice) FILTER (period = 'previous') AS previous_orders,
       count(DISTINCT sale_month) FILTER (period = 'main') AS active_months,
       count(DISTINCT sale_month) FILTER (period = 'previous') AS previous_active_months,
       coalesce(round(yoy_corr, 12) >= 0.6, false) AND orders >= 6 AND previous_orders >= 6
           AS is_seasonal
FROM correlations JOIN kept_lines USING (stock_code)
GROUP BY stock_code, yoy_corr
