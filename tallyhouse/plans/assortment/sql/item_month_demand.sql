-- uses: main_sales, main_months
SELECT stock_code, sale_month, coalesce(sum(quantity), 0)::BIGINT AS units
FROM (SELECT stock_code, unnest((SELECT list(sale_month) FROM main_months)) AS sale_month
      FROM (SELECT DISTINCT stock_code FROM main_sales))
LEFT JOIN main_sales USING (stock_code, sale_month)
GROUP BY ALL
