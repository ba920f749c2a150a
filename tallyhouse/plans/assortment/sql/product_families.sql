-- uses: decided_items
SELECT left(stock_code, 5) AS family, count(*) AS variants, fsum(revenue) AS revenue,
       count(*) FILTER (recommendation IN ('delist', 'check_status')) AS leaving_items,
       variants - leaving_items - count(*) FILTER (recommendation = 'check_stock') AS staying_items,
       variants > 1 AND leaving_items = variants AS leaves_whole,
       if(staying_items > 0, leaving_items, 0) AS leaving_with_sibling
FROM decided_items
GROUP BY family
