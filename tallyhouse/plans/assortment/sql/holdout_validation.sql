-- uses: decided_items, holdout_items
SELECT recommendation, count(*) AS item_count, count(earned) AS sold_again,
       100 * sold_again / item_count AS sold_again_percent, coalesce(fsum(earned), 0) AS holdout_revenue,
       100 * holdout_revenue / (SELECT fsum(earned) FROM holdout_items) AS holdout_percent
FROM decided_items LEFT JOIN holdout_items USING (stock_code)
GROUP BY recommendation
