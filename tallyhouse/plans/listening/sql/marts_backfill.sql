-- uses: partition_readiness, served_marts
SELECT business_dt,
       CASE WHEN raw_rows = 0 THEN 'missing'
            WHEN business_dt NOT IN (SELECT business_dt FROM mart_geo) THEN 'empty'
            WHEN count(mart) = 0 THEN 'rejected'
            ELSE 'published' END AS status,
       raw_rows,
       count(*) FILTER (mart = 'mart_daily_content_type') AS type_rows,
       count(*) FILTER (mart = 'mart_geo') AS geo_rows,
       count(*) FILTER (mart = 'mart_content_top') AS title_rows,
       coalesce(sum(sessions) FILTER (mart = 'mart_geo'), 0)::BIGINT AS sessions,
       coalesce(sum(total_minutes) FILTER (mart = 'mart_geo'), 0)::BIGINT AS total_minutes
FROM partition_readiness LEFT JOIN served_marts USING (business_dt)
GROUP BY business_dt, raw_rows
