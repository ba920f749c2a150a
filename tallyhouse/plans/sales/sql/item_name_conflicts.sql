-- uses: coded_lines
SELECT stock_code, description, count(*) AS row_count,
       count(*) OVER (PARTITION BY stock_code) AS name_count
FROM coded_lines
WHERE is_product AND quantity > 0 AND price > 0 AND description IS NOT NULL
GROUP BY stock_code, description
QUALIFY name_count > 1
