WITH parsed AS (
    SELECT *, if(json_valid(user_params), user_params, NULL) AS params,
           if(regexp_full_match(registration_date, '\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d{4}/\d\d/\d\d'),
              try_strptime(registration_date, ['%Y-%m-%d', '%d.%m.%Y', '%Y/%m/%d'])::DATE,
              NULL) AS registered
    FROM market_users
)
SELECT user_id, bonus_group, registered, date_trunc('month', registered)::DATE AS cohort_month,
       params ->> '$.channel' AS channel, params ->> '$.device' AS device,
       params ->> '$.region' AS region, params ->> '$.segment' AS segment
FROM parsed
