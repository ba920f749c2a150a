-- uses: widely_coded_lines as coded_lines, judged_lines
SELECT period, invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       CASE WHEN copy_number > 0 THEN 'duplicate'
            WHEN failed_step IS NOT NULL
                THEN ['not_a_sale', 'quantity', 'price', 'not_a_product', 'cancelled', 'excluded'][failed_step - 1]
            WHEN quantity > 100 THEN 'bulk'
            WHEN coalesce(description, '') = '' THEN 'unnamed' END AS removed_by
FROM (SELECT *, unnest(range(copies)) AS copy_number FROM judged_lines)
