-- uses: readout_samples as samples, two_sample_tests
SELECT metric, control_n, test_n, control_value, test_value, difference, relative_lift, statistic,
       p_value
FROM two_sample_tests
