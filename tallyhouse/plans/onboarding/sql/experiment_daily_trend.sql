-- uses: daily_balance_samples as samples, two_sample_tests
SELECT metric AS report_dt, control_n AS control_users, test_n AS test_users,
       sum(balance) FILTER (ab_group = 'control') / nullif(control_n, 0) AS control_arpu,
       sum(balance) FILTER (ab_group = 'test') / nullif(test_n, 0) AS test_arpu,
       if(least(control_n, test_n) >= 10, any_value(p_value), NULL) AS p_value
FROM two_sample_tests JOIN samples USING (metric)
GROUP BY metric, control_n, test_n
