SELECT description IS NULL AS no_description, customer_id IS NULL AS no_customer,
       count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share,
       avg((quantity < 0)::INTEGER) AS negative_quantity_share,
       avg((price = 0)::INTEGER) AS zero_price_share
FROM invoice_lines
GROUP BY 1, 2
