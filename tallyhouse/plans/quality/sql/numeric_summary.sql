-- uses: coded_lines, history_users
WITH paid AS (FROM coded_lines WHERE is_product AND quantity > 0 AND price > 0),
numbers (measure, x) AS (
    SELECT 'price', price FROM paid
    UNION ALL SELECT 'quantity', quantity FROM paid
    UNION ALL SELECT 'user_deposit', deposits FROM history_users
    UNION ALL SELECT unnest(['price', 'quantity', 'user_deposit']), NULL
)
SELECT measure, count(x) AS value_count, fsum(x) AS total, favg(x) AS mean, stddev_samp(x) AS std_dev,
       min(x) AS minimum, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.99) AS p99, quantile_cont(x, 0.999) AS p999,
       max(x) AS maximum
FROM numbers
GROUP BY measure
