-- uses: decided_items
WITH lines AS (
    SELECT *, recommendation = 'check_stock' AS missing,
           recommendation = 'keep' AND abc <> 'C' AND period = 'main' AS steady,
           sale_month BETWEEN '2010-06-01' AND '2010-11-01' AS last_autumn
    FROM kept_lines JOIN decided_items USING (stock_code)
),
totals AS (
    SELECT count(DISTINCT stock_code) FILTER (missing) AS item_count,
           count(DISTINCT stock_code) FILTER (missing AND last_autumn) AS sold_last_year,
           coalesce(sum(amount) FILTER (missing AND period = 'main'), 0)::DOUBLE AS revenue,
           coalesce(sum(amount) FILTER (missing AND last_autumn), 0)::DOUBLE AS last_year_estimate,
           coalesce(sum(amount) FILTER (steady AND sale_month >= '2011-06-01'), 0)
               / sum(amount) FILTER (steady AND sale_month < '2011-06-01') AS growth
    FROM lines
)
SELECT *, revenue * growth AS growth_estimate FROM totals
