-- uses: prepared_users, prepared_orders
WITH days AS (
    SELECT user_id, event_ts::DATE AS day FROM market_events
    UNION SELECT user_id, order_ts::DATE FROM market_orders
),
audience AS (
    SELECT date_trunc('month', day)::DATE AS report_month, count(DISTINCT user_id) AS mau,
           count(user_id) / nullif(count(DISTINCT day) FILTER (user_id IS NOT NULL), 0) AS avg_dau
    FROM days GROUP BY ALL
)
SELECT report_month, mau, avg_dau, avg_dau / mau AS stickiness,
       (SELECT count(*) FROM prepared_users WHERE cohort_month = report_month) AS new_users,
       count(order_id) AS orders, count(DISTINCT user_id) AS buyers,
       coalesce(sum(paid), 0)::DOUBLE AS revenue, buyers / nullif(mau, 0) AS conversion,
       revenue / nullif(orders, 0) AS aov, revenue / nullif(mau, 0) AS arpu,
       revenue / nullif(buyers, 0) AS arppu
FROM audience LEFT JOIN prepared_orders ON order_month = report_month
GROUP BY report_month, mau, avg_dau
