-- uses: dated_auditions
SELECT adult_content_flg, is_weekend, sum(minutes)::BIGINT AS total_minutes, count(*) AS row_count
FROM dated_auditions
WHERE adult_content_flg IS NOT NULL
GROUP BY is_weekend, ROLLUP (adult_content_flg)
