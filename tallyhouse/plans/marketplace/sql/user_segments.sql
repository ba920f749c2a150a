-- uses: prepared_users
FROM (SELECT user_id, unnest(['channel', 'device', 'region', 'segment']) AS dimension,
             unnest([channel, device, region, segment]) AS dimension_value
      FROM prepared_users)
WHERE dimension_value IS NOT NULL
