-- uses: segment_samples as samples, two_sample_tests
SELECT metric.dimension, metric.dimension_value, rate.test_n AS users, rate.control_n AS rest_users,
       rate.test_value AS conversion, rate.control_value AS rest_conversion,
       rate.p_value AS conversion_p, mean.test_value AS arpu, mean.control_value AS rest_arpu,
       mean.p_value AS arpu_p
FROM two_sample_tests rate JOIN two_sample_tests mean USING (metric)
WHERE rate.is_rate AND NOT mean.is_rate
