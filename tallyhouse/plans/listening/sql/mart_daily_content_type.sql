-- uses: enriched_sessions
SELECT business_dt, main_content_type, adult_content_flg, kids_content_flg, is_weekend,
       sum(minutes)::BIGINT AS total_minutes, count(*) AS sessions, count(DISTINCT puid) AS unique_users
FROM enriched_sessions
GROUP BY ALL
