-- uses: item_features
SELECT reason, count(*) AS item_count, 100 * count(*) / sum(count(*)) OVER () AS z_percent,
       fsum(revenue) AS revenue, fsum(revenue_points) AS revenue_percent
FROM item_features
WHERE xyz = 'Z'
GROUP BY reason
