-- uses: mart_daily_content_type, mart_geo, mart_content_top
SELECT mart, business_dt, main_content_type,
       adult_content_flg::TINYINT AS adult_content_flg,
       kids_content_flg::TINYINT AS kids_content_flg,
       is_weekend::TINYINT AS is_weekend,
       usage_country_name, usage_geo_id_name, main_content_id, main_content_name,
       total_minutes, sessions, unique_users
FROM (
    SELECT 'mart_daily_content_type' AS mart, * FROM mart_daily_content_type
    UNION ALL BY NAME SELECT 'mart_geo' AS mart, * FROM mart_geo
    UNION ALL BY NAME SELECT 'mart_content_top' AS mart, * FROM mart_content_top
)
QUALIFY coalesce(min(total_minutes) OVER (PARTITION BY business_dt), 0) >= 0
