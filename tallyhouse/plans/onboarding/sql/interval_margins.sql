-- uses: two_sample_tests
-- Half the width of each difference's 95% interval. Student's critical value is found by bisection.
WITH RECURSIVE bisection (metric, guess, stride) AS (
    SELECT metric, 8::DOUBLE, 4::DOUBLE FROM two_sample_tests
    UNION ALL
    SELECT metric,
           guess + stride * sign(list_sum([
               gap * peak * (1 + (guess + gap) ** 2 / freedom) ** (-(freedom + 1) / 2) FOR gap IN gaps
           ]) / 10 - 0.025),
           stride / 2
    FROM bisection JOIN two_sample_tests USING (metric)
    WHERE stride > 1e-13
)
SELECT *, if(is_rate, 1.959963984540054, guess) * standard_error AS margin
FROM two_sample_tests JOIN bisection USING (metric)
WHERE stride <= 1e-13
