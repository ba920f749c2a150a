-- uses: judged_lines
WITH rules (step, rule_name) AS (
    VALUES (0, 'input'), (1, 'duplicate'), (2, 'not_a_sale'), (3, 'quantity'), (4, 'price'),
           (5, 'not_a_product'), (6, 'cancelled'), (7, 'excluded')
),
counts AS (
    SELECT period, step, rule_name, coalesce(sum(copies), 0) AS input_rows,
           if(step = 1, input_rows - count(copies), count(*) FILTER (failed_step = step))::BIGINT
               AS rows_removed
    FROM (SELECT *, unnest(['previous', 'main']) AS period FROM rules)
    LEFT JOIN judged_lines USING (period)
    GROUP BY period, step, rule_name
)
SELECT period, step, rule_name,
       (input_rows - sum(rows_removed) OVER (PARTITION BY period ORDER BY step))::BIGINT AS rows_left,
       rows_removed, 100 * rows_removed / nullif(input_rows, 0) AS removed_percent
FROM counts
