-- uses: first_risk_samples as samples, two_sample_tests
WITH history AS (
    SELECT risk_level AS metric, count(*) AS users, avg(converted) AS rate
    FROM first_risks WHERE ab_group IS NULL GROUP BY ALL
)
SELECT metric AS risk_level, coalesce(users, 0) AS history_users, control_n AS control_users,
       test_n AS test_users, rate AS history_rate, control_value AS control_rate,
       test_value AS test_rate, difference, statistic AS z, if(upper < 1e-12, 0, upper) AS p_value,
       coalesce(upper < 0.05, false) AS significant
FROM (SELECT *, if(statistic > 0, tail, 1 - tail) AS upper FROM two_sample_tests)
LEFT JOIN history USING (metric)
