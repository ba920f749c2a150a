WITH names AS (
    SELECT upper(stock_code) AS code, stock_code = upper(stock_code) AS is_upper,
           trim(description, E' \t\r\n') AS name, count(*) AS lines
    FROM invoice_lines WHERE description IS NOT NULL GROUP BY ALL
),
kinds AS (
    SELECT code, is_upper, sum(lines)::BIGINT AS all_lines, first(name ORDER BY lines DESC, name) AS name
    FROM names GROUP BY code, is_upper
)
SELECT code AS stock_code, u.all_lines AS upper_rows, o.all_lines AS other_rows,
       u.name AS upper_name, o.name AS other_name, u.name <> o.name AS names_differ
FROM kinds u JOIN kinds o USING (code)
WHERE u.is_upper AND NOT o.is_upper
