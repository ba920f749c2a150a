-- uses: mature_users
SELECT cohort_week, channel, count(*) AS users, count(*) FILTER (returned) AS retained,
       count(*) FILTER (bought) AS buyers, retained / users AS retention, buyers / users AS conversion
FROM mature_users
WHERE channel IS NOT NULL
GROUP BY cohort_week, channel
