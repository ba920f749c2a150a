-- uses: user_profiles
SELECT first_channel AS channel, cohort_week, count(*) AS new_users,
       count(*) / sum(count(*)) OVER (PARTITION BY cohort_week) AS user_share
FROM user_profiles
WHERE first_channel IS NOT NULL
GROUP BY first_channel, ROLLUP (cohort_week)
