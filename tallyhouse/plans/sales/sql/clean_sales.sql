-- uses: kept_lines
SELECT period, invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       sale_month, amount::DOUBLE AS revenue
FROM kept_lines
