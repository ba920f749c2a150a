-- uses: first_risks
SELECT metric, true AS is_rate, ab_group, converted AS x
FROM unnest(['low', 'medium', 'high']) levels(metric)
LEFT JOIN first_risks ON risk_level = metric AND ab_group IN ('control', 'test')
