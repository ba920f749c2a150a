-- uses: xyz_classes
WITH shop AS (
    SELECT sale_month, sum(units) / avg(sum(units)) OVER () AS season
    FROM item_month_demand GROUP BY sale_month
)
SELECT stock_code, xyz, stddev_pop(units / season) / avg(units / season) AS adjusted_cv,
       CASE WHEN round(adjusted_cv, 12) <= 0.5 THEN 'X' WHEN round(adjusted_cv, 12) <= 1 THEN 'Y'
            ELSE 'Z' END AS adjusted_xyz,
       adjusted_xyz <> xyz AS changed, (SELECT stddev_pop(season) FROM shop) AS shop_cv
FROM item_month_demand JOIN shop USING (sale_month) JOIN xyz_classes USING (stock_code)
WHERE season > 0
GROUP BY stock_code, xyz
