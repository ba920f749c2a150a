-- uses: mature_users, monthly_stickiness, acquisition_by_channel
WITH engagement AS (
    SELECT channel, avg(stickiness) AS stickiness FROM monthly_stickiness WHERE mau > 0 GROUP BY channel
),
economics AS (
    SELECT channel, count(*) AS mature, favg(cac) AS mean_cac,
           favg(cac) FILTER (cohort_month = '2024-10-01')
               / nullif(favg(cac) FILTER (cohort_month = '2024-04-01'), 0) - 1 AS cac_change,
           avg(paid) AS ltv, ltv / nullif(mean_cac, 0) - 1 AS roi,
           count(*) FILTER (bought) / mature AS conversion,
           count(*) FILTER (returned) / mature AS retention
    FROM mature_users GROUP BY channel
)
SELECT channel, new_users AS users, user_share, stickiness, coalesce(mature, 0) AS mature_users,
       mean_cac AS cac, cac_change, ltv, roi, conversion, retention,
       coalesce(round(roi, 12) > 0 AND retention >= 0.05 AND conversion >= 0.07, false) AS passes
FROM acquisition_by_channel JOIN engagement USING (channel) LEFT JOIN economics USING (channel)
WHERE cohort_week IS NULL
