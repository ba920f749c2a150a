-- uses: market_flat_events
WITH steps (step_position, step) AS (
    VALUES (1, 'page_view'), (2, 'product_view'), (3, 'add_to_cart'), (4, 'checkout_start'),
           (5, 'checkout_complete')
),
reached AS (
    SELECT DISTINCT user_id, channel AS own_channel, event_type FROM market_flat_events
    WHERE user_id IS NOT NULL AND event_type IN (SELECT step FROM steps)
),
counts AS (
    SELECT channel, step_position, step, count(user_id) AS users
    FROM (SELECT own_channel AS channel FROM reached UNION SELECT NULL)
    JOIN steps ON true
    LEFT JOIN reached ON event_type = step AND (channel IS NULL OR channel = own_channel)
    GROUP BY ALL
)
SELECT *, 100 * users / nullif(first_value(users) OVER funnel, 0) AS percent_of_first,
       if(lag(users) OVER funnel = 0, 0, 100 * users / lag(users) OVER funnel) AS percent_of_previous
FROM counts
WINDOW funnel AS (PARTITION BY channel ORDER BY step_position)
