-- uses: arm_members
SELECT unnest(generate_series(min(enrolled), max(enrolled), INTERVAL 1 DAY))::DATE AS report_dt
FROM arm_members
