-- uses: user_profiles
SELECT first_channel AS channel, cohort_week, count(*) AS users, favg(cac) AS cac
FROM user_profiles
WHERE first_channel IS NOT NULL
GROUP BY ALL
