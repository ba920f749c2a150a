-- uses: coded_lines
SELECT anomaly, count(invoice) AS row_count,
       row_count / (SELECT greatest(count(*), 1) FROM invoice_lines) AS row_share,
       count(DISTINCT invoice) AS invoices, coalesce(sum(amount), 0)::DOUBLE AS amount,
       count(customer_id) AS known_customer_rows
FROM unnest(['cancellation', 'positive_cancellation', 'adjustment', 'write_off', 'zero_price',
             'negative_price', 'free_goods']) classes(anomaly)
LEFT JOIN coded_lines ON CASE anomaly
    WHEN 'cancellation' THEN is_cancellation
    WHEN 'positive_cancellation' THEN is_cancellation AND quantity > 0
    WHEN 'adjustment' THEN invoice LIKE 'A%'
    WHEN 'write_off' THEN quantity < 0 AND NOT is_cancellation
    WHEN 'zero_price' THEN price = 0
    WHEN 'negative_price' THEN price < 0
    WHEN 'free_goods' THEN price = 0 AND quantity > 0 END
GROUP BY anomaly
