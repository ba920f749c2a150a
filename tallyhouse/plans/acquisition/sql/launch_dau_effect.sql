-- uses: daily_active_users
SELECT count(earlier) AS days_before, count(later) AS days_after, avg(earlier) AS mean_before,
       avg(later) AS mean_after, max(earlier) AS max_before, max(later) AS max_after,
       mean_after - mean_before AS change, 100 * change / mean_before AS change_percent
FROM (SELECT if(activity_dt < '2024-06-01', dau, NULL) AS earlier,
             if(activity_dt >= '2024-06-01', dau, NULL) AS later
      FROM daily_active_users)
