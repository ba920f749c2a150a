SELECT stage_position::INTEGER AS stage_position, stage
FROM unnest(['install / open_web', 'introduction', 'registration', 'main_page', 'onboarding_complete',
             'first_deposit', 'asset_purchase', 'second_deposit'])
     WITH ORDINALITY stages(stage, stage_position)
