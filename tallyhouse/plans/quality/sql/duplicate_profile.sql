WITH lines AS (SELECT *, count(*) AS copies FROM invoice_lines GROUP BY ALL),
labelled (scope, label, copies) AS (
    SELECT 'table', 'invoice_lines', copies FROM lines
    UNION ALL SELECT 'table', 'product_events', count(*) FROM product_events whole GROUP BY whole
    UNION ALL SELECT 'table', 'app_visits', count(*) FROM app_visits whole GROUP BY whole
    UNION ALL SELECT 'table', 'app_orders', count(*) FROM app_orders whole GROUP BY whole
    UNION ALL SELECT 'table', 'ad_costs', count(*) FROM ad_costs whole GROUP BY whole
    UNION ALL SELECT 'item', stock_code, copies FROM lines
    UNION ALL SELECT 'month', strftime(invoice_date, '%Y-%m'), copies FROM lines
    UNION ALL
    SELECT 'window', if(invoice_date::DATE BETWEEN '2010-12-01' AND '2010-12-09', 'inside', 'outside'),
           copies
    FROM lines
),
counts AS (
    SELECT scope, label, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS duplicates
    FROM labelled GROUP BY ALL
)
SELECT *, duplicates / row_count AS duplicate_rate,
       duplicates / nullif(if(scope = 'table', duplicates, (SELECT sum(copies - 1) FROM lines)), 0)
           AS share_of_duplicates
FROM counts
WHERE scope <> 'item' OR duplicates > 0
