WITH history AS (FROM product_events WHERE ab_group IS NULL),
entries (dimension, segment, first_dt, user_id) AS (
    SELECT 'all', 'all', first_dt, user_id FROM history
    UNION ALL
    SELECT unnest(['country', 'platform']), unnest([country_code, platform]), first_dt, user_id
    FROM history WHERE event_name = 'install / open_web'
),
known AS (FROM entries WHERE segment IS NOT NULL),
counts AS (
    SELECT dimension, segment, first_dt, count(DISTINCT user_id) AS new_users
    FROM (SELECT DISTINCT dimension, segment FROM known)
    JOIN (SELECT DISTINCT dimension, first_dt FROM known) USING (dimension)
    LEFT JOIN known USING (dimension, segment, first_dt)
    GROUP BY ALL
)
SELECT *, if(count(*) OVER week = 7, avg(new_users) OVER week, NULL) AS rolling_mean,
       avg(new_users) OVER (PARTITION BY dimension, segment, isodow(first_dt))
           / avg(new_users) OVER (PARTITION BY dimension, segment) AS weekday_ratio
FROM counts
WINDOW week AS (PARTITION BY dimension, segment ORDER BY first_dt
                ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
