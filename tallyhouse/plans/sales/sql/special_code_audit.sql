-- uses: distinct_lines
SELECT stock_code, sum(copies)::BIGINT AS row_count, fsum(amount::DOUBLE * copies) AS revenue,
       first(description ORDER BY description IS NULL, invoice_date, description) AS description,
       stock_code LIKE 'GIFT%' OR stock_code LIKE 'DCGS%' AS looks_like_goods,
       sum(if(period = 'main' AND is_sale AND quantity > 0 AND price > 0, amount, 0))::DOUBLE
           AS main_sales
FROM distinct_lines
WHERE NOT is_product
GROUP BY stock_code
