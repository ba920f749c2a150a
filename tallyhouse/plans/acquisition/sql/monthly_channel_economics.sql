-- uses: mature_users
SELECT *, ltv / nullif(cac, 0) - 1 AS roi, ltv / nullif(cac, 0) AS ltv_to_cac
FROM (SELECT cohort_month, channel, count(*) AS users, favg(cac) AS cac, sum(paid)::DOUBLE AS revenue,
             avg(paid) AS ltv
      FROM mature_users WHERE channel IS NOT NULL GROUP BY cohort_month, channel)
