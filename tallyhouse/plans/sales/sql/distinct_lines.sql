-- uses: coded_lines
SELECT *,
       row_number() OVER (ORDER BY invoice_date, invoice, description NULLS FIRST, country NULLS FIRST)
           AS line_number
FROM (SELECT *, count(*) AS copies FROM coded_lines GROUP BY ALL)
