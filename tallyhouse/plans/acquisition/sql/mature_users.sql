-- uses: activity_lifetimes
SELECT profile.*, profile.first_channel AS channel,
       coalesce(sum(revenue::DECIMAL(18, 2)) FILTER (lifetime < 28), 0) AS paid,
       bool_or(kind = 'order' AND lifetime < 28) AS bought,
       bool_or(kind = 'visit' AND lifetime BETWEEN 14 AND 27) AS returned
FROM user_profiles profile JOIN activity_lifetimes USING (user_id)
WHERE cohort_month <= '2024-10-01'
GROUP BY ALL
