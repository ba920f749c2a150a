-- uses: kept_lines
WITH counts AS (
    SELECT stock_code, description, count(*) AS lines FROM kept_lines WHERE period <> 'holdout'
    GROUP BY ALL
),
named AS (
    SELECT *, trim(first_value(description) OVER (
               PARTITION BY stock_code ORDER BY description IS NULL, lines DESC, description
           ), E' \t\r\n') AS item_name
    FROM counts
)
SELECT stock_code, item_name, sum(lines)::BIGINT AS line_count,
       sum(if(description IS DISTINCT FROM item_name, lines, 0))::BIGINT AS renamed_lines
FROM named
GROUP BY ALL
