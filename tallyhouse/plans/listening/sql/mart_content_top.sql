-- uses: enriched_sessions
SELECT business_dt, main_content_id, main_content_name, main_content_type,
       sum(minutes)::BIGINT AS total_minutes, count(*) AS sessions, count(DISTINCT puid) AS unique_users
FROM enriched_sessions
GROUP BY ALL
