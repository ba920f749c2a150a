SELECT channel, count(*) FILTER (is_visit) AS visit_rows, count(*) FILTER (NOT is_visit) AS cost_rows,
       CASE WHEN cost_rows = 0 THEN 'visits_only' WHEN visit_rows = 0 THEN 'costs_only' ELSE 'both' END
           AS presence
FROM (SELECT channel, true AS is_visit FROM app_visits UNION ALL SELECT channel, false FROM ad_costs)
GROUP BY channel
