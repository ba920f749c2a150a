-- uses: item_features
WITH numbers AS (
    SELECT unnest(['cv', 'c_revenue', 'c_orders', 'c_customers', 'c_active_months']) AS measure,
           unnest(if(abc = 'C', [cv, revenue, orders, customers, active_months], [cv])) AS x
    FROM (FROM item_features UNION ALL BY NAME SELECT NULL AS abc)
)
SELECT measure, count(x) AS value_count, fsum(x) AS total, favg(x) AS mean, stddev_samp(x) AS std_dev,
       min(x) AS minimum, quantile_cont(x, 0.1) AS p10, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS p90,
       max(x) AS maximum
FROM numbers
GROUP BY measure
