-- uses: valued_events
SELECT risk_level, ab_group,
       EXISTS (
           FROM valued_events later
           WHERE later.user_id = purchase.user_id AND later.event_name = 'second_deposit'
             AND if(purchase.ab_group IS NULL, later.ab_group IS NULL,
                    later.ab_group IN ('control', 'test'))
       )::INTEGER AS converted
FROM valued_events purchase
WHERE event_name = 'asset_purchase'
QUALIFY row_number() OVER (PARTITION BY ab_group, user_id ORDER BY event_ts, risk_level) = 1
