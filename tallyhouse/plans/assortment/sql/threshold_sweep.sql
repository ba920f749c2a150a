-- uses: decided_items
WITH variants (parameter, setting) AS (
    SELECT 'rarity', unnest(['6/5', '12/10', '24/15', '36/25', '12/none'])
    UNION ALL SELECT 'stopped_by', unnest(['2011-02', '2011-03', '2011-05', '2011-07', '2011-08'])
    UNION ALL SELECT 'seasonal_corr', unnest(['0.4', '0.5', '0.6', '0.7', '0.8'])
    UNION ALL SELECT 'new_from', unnest(['2011-03', '2011-06', '2011-09'])
    UNION ALL SELECT 'group', 'CZ'
),
varied AS (
    SELECT *, split(if(parameter = 'rarity', setting, '12/10'), '/') AS limits,
           CASE WHEN strftime(first_sale, '%Y-%m') >= if(parameter = 'new_from', setting, '2011-06')
                    THEN 'watch_new'
                WHEN round(yoy_corr, 12) >= if(parameter = 'seasonal_corr', setting, '0.6')::DOUBLE
                     AND least(orders, previous_orders) >= 6 THEN 'keep_seasonal'
                WHEN strftime(last_sale, '%Y-%m') <= if(parameter = 'stopped_by', setting, '2011-05')
                    THEN if(abc = 'C', 'check_status', 'check_stock')
                WHEN item_group = 'CZ' AND NOT has_companion AND orders <= limits[1]::INTEGER
                     AND (customers + anonymous_orders <= TRY_CAST(limits[2] AS INTEGER)) IS NOT FALSE
                    THEN 'delist' END AS advice,
           if(parameter = 'group', item_group = 'CZ', advice = 'delist') AS listed
    FROM variants LEFT JOIN decided_items ON true
)
SELECT parameter, setting, count(*) FILTER (listed) AS candidates,
       fsum(if(listed, item_points, 0)) AS item_percent,
       fsum(if(listed, revenue_points, 0)) AS revenue_percent,
       count(*) FILTER (listed AND recommendation = 'delist') AS shared_with_base,
       count(*) FILTER (advice = 'check_status') AS check_status
FROM varied
GROUP BY parameter, setting
