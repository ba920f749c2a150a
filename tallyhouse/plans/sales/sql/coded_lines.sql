SELECT * REPLACE (upper(stock_code) AS stock_code),
       regexp_full_match(upper(stock_code), '[0-9]{5}[A-Z]*') AS is_product,
       regexp_matches(invoice, '^[0-9]') AS is_sale,
       invoice LIKE 'C%' AS is_cancellation,
       invoice = '900001' AND upper(stock_code) = '20417' AS is_excluded,
       quantity * price::DECIMAL(18, 2) AS amount,
       date_trunc('month', invoice_date)::DATE AS sale_month,
       CASE WHEN sale_month BETWEEN '2009-12-01' AND '2010-11-01' THEN 'previous'
            WHEN sale_month BETWEEN '2010-12-01' AND '2011-11-01' THEN 'main'
            WHEN sale_month = '2011-12-01' THEN 'holdout' END AS period
FROM invoice_lines
