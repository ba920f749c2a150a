-- uses: distinct_lines
SELECT invoice, stock_code, customer_id, invoice_date, quantity, price, amount::DOUBLE AS amount
FROM distinct_lines line
WHERE is_product AND quantity > 0 AND price > 0 AND EXISTS (
    FROM distinct_lines manual
    WHERE manual.stock_code = 'M' AND manual.is_cancellation AND manual.customer_id = line.customer_id
      AND manual.invoice_date::DATE = line.invoice_date::DATE AND manual.amount = -line.amount
)
