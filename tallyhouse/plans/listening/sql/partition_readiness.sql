-- uses: dated_auditions
SELECT day::DATE AS business_dt, count(log.business_dt) AS raw_rows, raw_rows > 0 AS is_ready
FROM generate_series(DATE '2024-09-01', DATE '2024-12-11', INTERVAL 1 DAY) days(day)
LEFT JOIN dated_auditions log ON log.business_dt = day::DATE
GROUP BY day
