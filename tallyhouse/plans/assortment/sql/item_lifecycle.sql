-- uses: item_month_demand
WITH spans AS (
    SELECT stock_code, min(sale_month) AS first_sale, max(sale_month) AS last_sale
    FROM kept_lines WHERE period <> 'holdout' GROUP BY ALL
)
SELECT stock_code, first_sale, last_sale, first_sale >= '2011-06-01' AS is_new,
       last_sale <= '2011-05-01' AS is_stopped,
       if(is_new AND count(*) >= 3, stddev_pop(units) / avg(units), NULL) AS launch_cv,
       CASE WHEN round(launch_cv, 12) <= 0.5 THEN 'X' WHEN round(launch_cv, 12) <= 1 THEN 'Y'
            WHEN launch_cv > 1 THEN 'Z' END AS launch_xyz
FROM spans JOIN item_month_demand USING (stock_code)
WHERE sale_month >= first_sale
GROUP BY stock_code, first_sale, last_sale
