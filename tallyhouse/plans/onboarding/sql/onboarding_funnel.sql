-- uses: first_stage_events
WITH reached (dimension, segment, reached_stage) AS (
    SELECT unnest(['all', 'platform', 'country']), unnest(['all', platform, country_code]), stage
    FROM first_stage_events WHERE population = 'history'
    UNION ALL SELECT 'arm', ab_group, stage FROM first_stage_events WHERE population = 'experiment'
),
counts AS (
    SELECT dimension, segment, stage_position, stage, count(*) FILTER (reached_stage = stage) AS users
    FROM reached JOIN onboarding_stages ON segment IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * users / nullif(first_value(users) OVER stages, 0) AS percent_of_first,
       if(lag(users) OVER stages = 0, 0, 100 * users / lag(users) OVER stages) AS percent_of_previous
FROM counts
WINDOW stages AS (PARTITION BY dimension, segment ORDER BY stage_position)
