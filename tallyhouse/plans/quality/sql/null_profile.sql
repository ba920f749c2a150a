-- uses: input_cells
SELECT table_name, column_name, position, data_type, count(*) AS row_count,
       count(*) FILTER (cell IS NULL OR (data_type = 'double' AND cell LIKE '%nan')) AS null_count,
       null_count / row_count AS null_share
FROM input_cells
GROUP BY table_name, column_name, position, data_type
