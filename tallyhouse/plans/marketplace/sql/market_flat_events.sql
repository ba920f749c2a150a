-- uses: prepared_users
WITH parsed AS (
    SELECT DISTINCT *, if(json_valid(event_params), event_params, NULL) AS params,
           params ->> '$.page' AS page, params ->> '$.product_id' AS product_id
    FROM market_events
)
SELECT event_id, user_id, event_ts, event_ts::DATE AS event_date, event_type, page, product_id, category,
       list_price, registered, channel, device, region, segment
FROM parsed LEFT JOIN market_products USING (product_id) LEFT JOIN prepared_users USING (user_id)
