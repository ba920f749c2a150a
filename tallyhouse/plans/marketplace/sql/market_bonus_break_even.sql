-- uses: horizon_samples as samples, interval_margins
WITH buyers AS (
    SELECT metric, count(*) FILTER (bought AND ab_group = 'control') AS control_buyers,
           count(*) FILTER (bought AND ab_group = 'test') AS test_buyers
    FROM samples
    GROUP BY metric
),
rewarded AS (SELECT test_buyers AS bonuses FROM buyers WHERE metric = 21)
SELECT metric AS horizon_days, control_n AS control_users, test_n AS test_users, control_buyers, test_buyers,
       difference AS uplift, difference - margin AS ci_low, difference + margin AS ci_high,
       bonuses, difference * test_n / nullif(bonuses, 0) AS break_even_bonus
FROM interval_margins JOIN buyers USING (metric), rewarded
