-- uses: user_profiles
WITH active AS (
    SELECT DISTINCT user_id, first_channel, session_start::DATE AS day,
           date_trunc('month', session_start)::DATE AS month
    FROM app_visits JOIN user_profiles USING (user_id)
),
cells AS (
    SELECT unnest((SELECT list(DISTINCT month) FROM active)) AS activity_month, channel
    FROM (SELECT first_channel AS channel FROM user_profiles UNION SELECT NULL)
)
SELECT activity_month, channel, count(DISTINCT user_id) AS mau,
       if(mau = 0, 0, count(user_id) / count(DISTINCT day)) AS avg_dau,
       if(mau = 0, 0, avg_dau / mau) AS stickiness
FROM cells LEFT JOIN active ON month = activity_month AND (channel IS NULL OR channel = first_channel)
GROUP BY activity_month, channel
