SELECT session_start::DATE AS activity_dt, count(DISTINCT user_id) AS dau FROM app_visits GROUP BY ALL
