-- uses: open_purchase_stacks
SELECT line.*, cancellation.invoice_date AS closed_at,
       CASE WHEN NOT line.is_sale THEN 2
            WHEN line.quantity <= 0 THEN 3
            WHEN line.price <= 0 THEN 4
            WHEN NOT line.is_product THEN 5
            WHEN closed_at < '2011-12-01' OR (closed_at IS NOT NULL AND line.period = 'holdout') THEN 6
            WHEN line.is_excluded THEN 7 END AS failed_step
FROM distinct_lines line
LEFT JOIN open_purchase_stacks cancellation ON cancellation.closed_line = line.line_number
WHERE line.period IS NOT NULL
