-- uses: onboarding_stages
SELECT if(ab_group IS NULL, 'history', 'experiment') AS population, user_id, stage_position, stage,
       event_ts, ab_group, platform, country_code
FROM product_events JOIN onboarding_stages ON stage = event_name
WHERE ab_group IS NULL OR ab_group IN ('control', 'test')
QUALIFY row_number() OVER (
    PARTITION BY population, user_id, stage ORDER BY event_ts, ab_group, platform, country_code
) = 1
