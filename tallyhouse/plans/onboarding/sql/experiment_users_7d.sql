-- uses: experiment_events
WITH starts AS (
    SELECT user_id, ab_group, first_ts,
           first_ts + INTERVAL 168 HOUR <= (SELECT max(event_ts) FROM experiment_events) AS is_complete
    FROM experiment_events
    GROUP BY user_id, ab_group, first_ts
    QUALIFY count(*) OVER (PARTITION BY user_id) = 1
),
windows AS (
    SELECT user_id, list(DISTINCT event_name) AS names, sum(deposit) AS deposits
    FROM experiment_events
    WHERE event_ts >= first_ts AND event_ts < first_ts + INTERVAL 168 HOUR
    GROUP BY user_id
)
SELECT starts.*,
       if(is_complete, 'registration' IN coalesce(names, []), NULL) AS registered,
       if(is_complete, 'first_deposit' IN coalesce(names, []), NULL) AS first_deposit,
       if(is_complete, 'second_deposit' IN coalesce(names, []), NULL) AS second_deposit,
       if(is_complete, coalesce(deposits, 0), NULL)::DOUBLE AS deposit_sum
FROM starts LEFT JOIN windows USING (user_id)
