-- uses: open_purchase_stacks
SELECT c.customer_id, c.stock_code, -c.quantity AS quantity, c.price,
       c.invoice AS cancel_invoice, c.invoice_date AS cancel_ts,
       p.invoice AS purchase_invoice, p.invoice_date AS purchase_ts,
       len(stack) AS open_purchases,
       len(list_distinct([purchase.sale_month FOR purchase IN stack])) > 1 AS spans_months
FROM open_purchase_stacks c LEFT JOIN distinct_lines p ON p.line_number = c.closed_line
