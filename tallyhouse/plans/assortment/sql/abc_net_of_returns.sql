-- uses: main_abc
WITH netted AS (
    SELECT stock_code, revenue, abc, sum(amount) AS net
    FROM main_abc JOIN distinct_lines USING (stock_code)
    WHERE period = 'main' AND price > 0 AND invoice NOT LIKE 'A%' AND NOT is_excluded
    GROUP BY ALL
)
SELECT stock_code, revenue, abc, net::DOUBLE AS net_revenue,
       sum(net) OVER (ORDER BY net DESC, stock_code) / nullif(sum(net) OVER (), 0) AS net_cum_share,
       CASE WHEN round(net_cum_share, 14) <= 0.8 THEN 'A' WHEN round(net_cum_share, 14) <= 0.95 THEN 'B'
            WHEN net_cum_share > 0.95 THEN 'C' END AS net_abc,
       abc <> net_abc AS changed
FROM netted
