-- uses: scorecard_samples as samples, interval_margins
SELECT metric, if(is_rate, 'percent', 'amount') AS unit, control_n, test_n,
       scale * control_value AS control_value, scale * test_value AS test_value,
       scale * difference AS difference, scale * (tests.difference - margin) AS ci_low,
       scale * (tests.difference + margin) AS ci_high, p_value
FROM (SELECT *, if(is_rate, 100, 1) AS scale FROM interval_margins) tests
