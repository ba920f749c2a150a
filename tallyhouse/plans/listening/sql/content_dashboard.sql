-- uses: mart_daily_content_type, mart_geo, mart_content_top
WITH points (chart, shown, label, content_type, minutes, listeners) AS (
    SELECT 'daily', 1000, business_dt::VARCHAR, NULL, total_minutes, NULL FROM mart_daily_content_type
    UNION ALL
    SELECT 'weekend', 2, if(is_weekend, 'weekend', 'weekday'), NULL, total_minutes, NULL
    FROM mart_daily_content_type
    UNION ALL
    SELECT 'content_type', 50, main_content_type, NULL, total_minutes, NULL FROM mart_daily_content_type
    UNION ALL
    SELECT 'region', 10, usage_geo_id_name, NULL, total_minutes, NULL FROM mart_geo
    UNION ALL
    SELECT 'title', 10, main_content_name, main_content_type, total_minutes, unique_users
    FROM mart_content_top
),
totals AS (
    SELECT chart, shown, label, content_type,
           coalesce(sum(minutes), 0)::BIGINT AS total_minutes, sum(listeners)::BIGINT AS user_days
    FROM points GROUP BY ALL
)
SELECT chart,
       (row_number() OVER (PARTITION BY chart ORDER BY total_minutes DESC, label, content_type))::INTEGER
           AS position,
       label, content_type, total_minutes,
       if(chart = 'weekend',
          100 * total_minutes / nullif(sum(total_minutes) OVER (PARTITION BY chart), 0),
          NULL) AS minutes_percent,
       user_days
FROM totals
QUALIFY position <= shown
