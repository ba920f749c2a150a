-- uses: weekly_cohorts, activity_lifetimes
WITH weeks AS (
    SELECT horizon_days, first_channel AS channel, date_trunc('week', first_ts)::DATE AS cohort_week,
           (datediff('day', date_trunc('week', first_ts), date_trunc('week', activity_ts)) / 7)::INTEGER
               AS life_week,
           sum(coalesce(revenue, 0)::DECIMAL(18, 2)) AS paid
    FROM activity_lifetimes JOIN unnest([70, 364]) horizons(horizon_days) ON lifetime <= horizon_days
    WHERE kind = 'order'
    GROUP BY 1, 2, 3, 4
)
SELECT horizon_days, channel, cohort_week, life_week, users, cac, paid::DOUBLE AS revenue,
       (sum(paid) OVER (PARTITION BY horizon_days, channel, cohort_week ORDER BY life_week))::DOUBLE
           AS cum_revenue,
       cum_revenue / users AS ltv, 100 * (ltv - cac) / nullif(cac, 0) AS roi_percent
FROM weeks JOIN weekly_cohorts USING (channel, cohort_week)
