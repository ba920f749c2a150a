-- uses: experiment_events
WITH sizes AS (
    SELECT dimension, segment, count(DISTINCT user_id) FILTER (ab_group = 'control') AS control_users,
           count(DISTINCT user_id) FILTER (ab_group = 'test') AS test_users,
           control_users + test_users AS n
    FROM (SELECT *, unnest(['all', 'first_dt', 'country', 'platform']) AS dimension,
                 unnest(['all', first_dt::VARCHAR, country_code, platform]) AS segment
          FROM experiment_events)
    WHERE segment IS NOT NULL
    GROUP BY dimension, segment
),
tails AS (
    SELECT *, 2 * list_sum([exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) - n * ln(2))
                            FOR k IN range(least(control_users, test_users) + 1)]) AS both_tails
    FROM sizes
)
SELECT dimension, segment, control_users, test_users, control_users / n AS control_share,
       if(both_tails < 1e-12, 0, least(both_tails, 1)) AS p_value
FROM tails
