-- uses: abc_classes, main_sales
SELECT main.* EXCLUDE (period), coalesce(previous.abc, 'not_sold') AS previous_abc,
       coalesce(previous.revenue, 0) AS previous_revenue
FROM abc_classes main
LEFT JOIN abc_classes previous ON previous.stock_code = main.stock_code AND previous.period = 'previous'
WHERE main.period = 'main'
