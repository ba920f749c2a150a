-- uses: market_flat_events
WITH months AS (
    SELECT date_trunc('month', event_ts)::DATE AS report_month, category,
           count(DISTINCT user_id) FILTER (event_type = 'checkout_start') AS started,
           count(DISTINCT user_id) FILTER (event_type = 'checkout_complete') AS completed,
           completed / nullif(started, 0) AS conversion
    FROM market_flat_events
    WHERE user_id IS NOT NULL AND event_type IN ('checkout_start', 'checkout_complete')
    GROUP BY report_month, ROLLUP (category)
    HAVING category IS NOT NULL OR grouping(category) = 1
)
SELECT now.*, now.conversion - before.conversion AS change
FROM months now
LEFT JOIN months before ON before.category IS NOT DISTINCT FROM now.category
                       AND before.report_month = now.report_month - INTERVAL 1 MONTH
