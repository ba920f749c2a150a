-- ABC and XYZ classes of one year of sales, given as the table what_if_sales.
WITH months AS (
    SELECT stock_code, sum(amount) AS amount, sum(quantity) AS units
    FROM what_if_sales GROUP BY stock_code, sale_month
),
items AS (
    SELECT stock_code, sum(amount) AS amount, sum(units) AS total,
           12 * sum(units * units) - sum(units) * sum(units) AS scatter
    FROM months GROUP BY stock_code
)
SELECT stock_code, 100 * amount / sum(amount) OVER () AS revenue_points,
       100 / count(*) OVER () AS item_points,
       CASE WHEN sum(amount) OVER so_far <= 0.8 * sum(amount) OVER () THEN 'A'
            WHEN sum(amount) OVER so_far <= 0.95 * sum(amount) OVER () THEN 'B' ELSE 'C' END AS abc,
       CASE WHEN 4 * scatter <= total * total THEN 'X' WHEN scatter <= total * total THEN 'Y'
            ELSE 'Z' END AS xyz,
       abc || xyz AS item_group
FROM items
WINDOW so_far AS (ORDER BY amount DESC, stock_code)
