-- uses: decided_items
WITH months AS (
    SELECT period, sale_month, stock_code, sum(amount)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units
    FROM kept_lines WHERE period <> 'holdout' GROUP BY ALL
)
SELECT period, sale_month, (month(sale_month) % 12 + 1)::INTEGER AS fiscal_month,
       printf('%02d %s', fiscal_month, lower(strftime(sale_month, '%b'))) AS month_label, stock_code,
       names.item_name, coalesce(abc, 'not_in_main') AS abc, coalesce(xyz, 'not_in_main') AS xyz,
       coalesce(item_group, 'not_in_main') AS item_group,
       coalesce(recommendation, 'not_in_main') AS recommendation, months.revenue, months.units
FROM months JOIN canonical_names names USING (stock_code) LEFT JOIN decided_items USING (stock_code)
