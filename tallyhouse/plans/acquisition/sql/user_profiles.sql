WITH touches AS (
    SELECT user_id, min(session_start) AS first_ts,
           first(channel ORDER BY channel IS NULL, session_start, channel) AS first_channel
    FROM app_visits GROUP BY user_id
),
spend AS (SELECT channel, dt, sum(coalesce(costs, 0)::DECIMAL(18, 2)) AS spent FROM ad_costs GROUP BY ALL)
SELECT touches.*, date_trunc('week', first_ts)::DATE AS cohort_week,
       date_trunc('month', first_ts)::DATE AS cohort_month,
       spent / count(*) OVER (PARTITION BY first_channel, first_ts::DATE) AS cac
FROM touches LEFT JOIN spend ON channel = first_channel AND dt = first_ts::DATE
