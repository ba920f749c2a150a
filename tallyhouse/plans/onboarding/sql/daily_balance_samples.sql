-- uses: enrolment_days
SELECT report_dt AS metric, false AS is_rate, member.ab_group,
       sum(if(event_ts::DATE <= report_dt, deposit, 0)) AS balance,
       if(enrolled <= report_dt, balance, NULL) AS x
FROM (SELECT *, unnest((SELECT list(report_dt) FROM enrolment_days)) AS report_dt FROM arm_members) member
JOIN experiment_events USING (user_id)
GROUP BY report_dt, member.ab_group, user_id, enrolled
