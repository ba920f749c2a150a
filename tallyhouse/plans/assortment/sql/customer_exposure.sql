-- uses: decided_items
WITH spending AS (
    SELECT sum(amount) AS spent, sum(amount) FILTER (recommendation = 'delist') AS exposed
    FROM main_sales JOIN decided_items USING (stock_code)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
bands (band, low, high) AS (VALUES (1, 0, 0.05), (2, 0.05, 0.2), (3, 0.2, 0.5), (4, 0.5, 1))
SELECT band, high::DOUBLE AS upper_share, count(spent) AS customers,
       coalesce(sum(spent), 0)::DOUBLE AS revenue, coalesce(sum(exposed), 0)::DOUBLE AS delist_revenue,
       coalesce(100 * revenue / (SELECT sum(amount) FROM main_sales), 0) AS revenue_percent
FROM bands LEFT JOIN spending ON exposed > low * spent AND exposed <= high * spent
GROUP BY band, high
