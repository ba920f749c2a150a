SELECT * EXCLUDE (msk_business_dt_str),
       TRY_CAST(msk_business_dt_str AS DATE) AS business_dt,
       isodow(business_dt) >= 6 AS is_weekend,
       TRY_CAST(trunc(hours_sessions_long * 60) AS INTEGER) AS minutes
FROM auditions
WHERE strftime(TRY_CAST(msk_business_dt_str AS DATE), '%Y-%m-%d') = msk_business_dt_str
  AND length(msk_business_dt_str) = 10
