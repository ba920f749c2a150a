-- uses: item_month_demand
SELECT stock_code, avg(units) AS mean_units, stddev_pop(units) AS std_units, std_units / mean_units AS cv,
       CASE WHEN round(cv, 12) <= 0.5 THEN 'X' WHEN round(cv, 12) <= 1 THEN 'Y' ELSE 'Z' END AS xyz
FROM item_month_demand
GROUP BY stock_code
