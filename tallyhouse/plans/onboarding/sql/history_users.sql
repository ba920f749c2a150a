-- uses: valued_events
SELECT user_id, sum(deposit) AS deposits,
       bool_or(event_name IN ('first_deposit', 'second_deposit')) AS is_payer
FROM valued_events
WHERE ab_group IS NULL
GROUP BY user_id
