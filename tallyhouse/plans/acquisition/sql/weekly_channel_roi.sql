-- uses: mature_users
WITH spending AS (
    SELECT channel, date_trunc('week', dt)::DATE AS cohort_week,
           sum(coalesce(costs, 0)::DECIMAL(18, 2))::DOUBLE AS spend
    FROM ad_costs GROUP BY ALL
)
SELECT cohort_week, channel, count(*) AS users, spend, spend / users AS cac,
       sum(paid)::DOUBLE AS revenue, avg(paid) AS ltv, revenue / nullif(spend, 0) - 1 AS roi,
       cohort_week + 6 > '2024-10-31' AS is_partial_week
FROM mature_users LEFT JOIN spending USING (channel, cohort_week)
WHERE channel IS NOT NULL
GROUP BY cohort_week, channel, spend
