-- uses: prepared_users, prepared_orders
WITH cohorts AS (
    SELECT cohort_month, count(*) AS users,
           (SELECT coalesce(sum(spend::DECIMAL(18, 2)), 0) FROM market_costs
            WHERE cost_month = cohort_month) AS spent,
           greatest(datediff('month', cohort_month, (SELECT max(order_month) FROM prepared_orders)), 0)
               AS age
    FROM prepared_users WHERE registered IS NOT NULL GROUP BY cohort_month
),
curve AS (
    SELECT *,
           (SELECT coalesce(sum(paid), 0) FROM prepared_orders JOIN prepared_users buyer USING (user_id)
            WHERE buyer.cohort_month = life.cohort_month
              AND order_month <= life.cohort_month + to_months(life_month)) AS earned
    FROM (SELECT *, unnest(range(age + 1))::INTEGER AS life_month FROM cohorts) life
)
SELECT cohort_month, life_month, users, spent / users AS cac, earned::DOUBLE AS cum_revenue,
       earned / users AS ltv, (earned - spent) / nullif(spent, 0) AS roi,
       min(if(roi >= 0, life_month, NULL)) OVER (PARTITION BY cohort_month) AS payback_month
FROM curve
