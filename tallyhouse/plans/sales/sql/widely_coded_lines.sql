-- uses: coded_lines as narrowly_coded_lines
SELECT * REPLACE (is_product OR stock_code[:4] IN ('GIFT', 'DCGS') OR stock_code = 'POST' AS is_product)
FROM narrowly_coded_lines
