-- uses: user_profiles
WITH activity (kind, user_id, activity_ts, revenue) AS (
    SELECT 'order', user_id, event_dt, revenue FROM app_orders
    UNION ALL SELECT 'visit', user_id, session_start, NULL FROM app_visits
)
SELECT activity.*, first_ts, first_channel, cac,
       floor((epoch_us(activity_ts) - epoch_us(first_ts)) / 86400e6)::BIGINT AS lifetime
FROM activity LEFT JOIN user_profiles USING (user_id)
