-- uses: dated_auditions
WITH times (table_name, moment) AS (
    SELECT 'invoice_lines', invoice_date FROM invoice_lines
    UNION ALL SELECT 'auditions', business_dt FROM dated_auditions
    UNION ALL SELECT 'product_events', event_ts FROM product_events
    UNION ALL SELECT 'app_visits', session_start FROM app_visits
    UNION ALL SELECT 'app_orders', event_dt FROM app_orders
    UNION ALL SELECT 'ad_costs', dt FROM ad_costs
)
SELECT table_name, date_trunc('month', moment)::DATE AS period_month, min(moment) AS first_ts,
       max(moment) AS last_ts, count(*) AS row_count, count(DISTINCT moment::DATE) AS active_days
FROM times
GROUP BY table_name, ROLLUP (period_month)
