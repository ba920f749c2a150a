-- uses: dated_auditions
SELECT business_dt, audition_id, puid, main_content_id, main_content_name, main_content_type,
       usage_country_name, usage_geo_id_name, adult_content_flg, kids_content_flg, is_weekend, minutes
FROM dated_auditions JOIN content_catalog USING (main_content_id)
WHERE adult_content_flg IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY business_dt, audition_id
    ORDER BY minutes DESC, main_content_id, main_content_name, main_content_type, puid,
             usage_country_name, usage_geo_id_name, adult_content_flg, kids_content_flg
) = 1
