-- uses: experiment_events
SELECT unnest(list(DISTINCT ab_group)) AS ab_group, user_id, min(first_dt) AS enrolled,
       sum(deposit) AS deposits, bool_or(event_name = 'registration') AS registered,
       bool_or(event_name = 'first_deposit') AS first_deposit,
       bool_or(event_name = 'second_deposit') AS second_deposit
FROM experiment_events
GROUP BY user_id
