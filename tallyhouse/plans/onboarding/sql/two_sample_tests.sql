-- The pooled z-test or Welch's test for each metric of the table samples (metric, is_rate, ab_group, x).
-- Tails are integrated numerically over |statistic| + exp(u), which converges to machine precision.
WITH sides AS (
    SELECT metric, is_rate, avg(x) AS pooled,
           count(x) FILTER (ab_group = 'control') AS control_n,
           count(x) FILTER (ab_group = 'test') AS test_n,
           avg(x) FILTER (ab_group = 'control') AS control_value,
           avg(x) FILTER (ab_group = 'test') AS test_value,
           if(is_rate, control_value * (1 - control_value), var_samp(x) FILTER (ab_group = 'control'))
               / control_n AS control_error,
           if(is_rate, test_value * (1 - test_value), var_samp(x) FILTER (ab_group = 'test'))
               / test_n AS test_error
    FROM samples
    GROUP BY metric, is_rate
),
statistics AS (
    SELECT *, test_value - control_value AS difference,
           difference / nullif(control_value, 0) AS relative_lift,
           nullif(sqrt(control_error + test_error), 0) AS standard_error,
           standard_error ** 4 / (control_error ** 2 / nullif(control_n - 1, 0)
                                  + test_error ** 2 / nullif(test_n - 1, 0)) AS freedom,
           exp(lgamma((freedom + 1) / 2) - lgamma(freedom / 2)) / sqrt(freedom * pi()) AS peak,
           difference / if(is_rate,
                           nullif(sqrt(pooled * (1 - pooled) * (1 / control_n + 1 / test_n)), 0),
                           standard_error) AS statistic,
           [exp(u / 10) FOR u IN range(-400, 400)] AS gaps
    FROM sides
)
SELECT *,
       list_sum([gap * if(is_rate,
                          exp(-((abs(statistic) + gap) ** 2) / 2) / sqrt(2 * pi()),
                          peak * (1 + (abs(statistic) + gap) ** 2 / freedom) ** (-(freedom + 1) / 2))
                 FOR gap IN gaps]) / 10 AS tail,
       if(2 * tail < 1e-12, 0, 2 * tail) AS p_value
FROM statistics
