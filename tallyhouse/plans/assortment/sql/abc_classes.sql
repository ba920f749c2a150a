-- uses: kept_lines
WITH items AS (
    SELECT period, stock_code, sum(amount) AS amount FROM kept_lines WHERE period <> 'holdout'
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER so_far AS revenue_rank, sum(amount) OVER so_far AS held,
           sum(amount) OVER (PARTITION BY period) AS whole, count(*) OVER (PARTITION BY period) AS items
    FROM items
    WINDOW so_far AS (PARTITION BY period ORDER BY amount DESC, stock_code)
)
SELECT period, stock_code, amount::DOUBLE AS revenue, revenue_rank, amount / whole AS revenue_share,
       held / whole AS cum_revenue_share, revenue_rank / items AS cum_item_share,
       CASE WHEN held <= 0.8 * whole THEN 'A' WHEN held <= 0.95 * whole THEN 'B' ELSE 'C' END AS abc
FROM ranked
