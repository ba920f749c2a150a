WITH cells (field, field_value) AS (
    SELECT 'invoice_prefix', left(invoice, 1) FROM invoice_lines
    UNION ALL
    SELECT 'write_off_note', description FROM invoice_lines WHERE quantity < 0 AND invoice NOT LIKE 'C%'
    UNION ALL SELECT 'free_goods_note', description FROM invoice_lines WHERE price = 0 AND quantity > 0
    UNION ALL SELECT 'event_name', event_name FROM product_events
    UNION ALL SELECT 'channel', channel FROM app_visits
    UNION ALL SELECT 'device', device FROM app_visits
    UNION ALL SELECT 'region', region FROM app_visits
)
SELECT field, row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, field_value) AS position,
       field_value, count(*) AS row_count
FROM cells
GROUP BY field, field_value
QUALIFY position <= CASE field WHEN 'write_off_note' THEN 10 WHEN 'free_goods_note' THEN 8
                    ELSE position END
