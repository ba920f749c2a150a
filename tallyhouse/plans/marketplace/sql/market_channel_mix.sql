-- uses: prepared_users, prepared_orders
WITH acquired AS (
    SELECT cohort_month, channel, count(DISTINCT user_id) AS users, sum(paid) AS paid
    FROM prepared_users LEFT JOIN prepared_orders USING (user_id)
    WHERE registered IS NOT NULL AND channel IS NOT NULL
    GROUP BY ALL
),
spending AS (
    SELECT cost_month AS cohort_month, channel, sum(spend::DECIMAL(18, 2)) AS spent
    FROM market_costs GROUP BY ALL
)
SELECT cohort_month, channel, coalesce(users, 0) AS new_users,
       new_users / sum(users) OVER (PARTITION BY cohort_month) AS user_share,
       coalesce(spent, 0)::DOUBLE AS spend,
       spend / nullif(sum(spent) OVER (PARTITION BY cohort_month), 0) AS budget_share,
       coalesce(paid, 0)::DOUBLE AS revenue, revenue / nullif(spend, 0) AS return_multiple
FROM acquired FULL JOIN spending USING (cohort_month, channel)
