-- uses: valued_events
SELECT * FROM valued_events WHERE ab_group IN ('control', 'test')
