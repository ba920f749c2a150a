-- uses: item_features
SELECT scheme, item_class, count(*) AS item_count, fsum(item_points) AS item_percent,
       fsum(revenue) AS revenue, fsum(revenue_points) AS revenue_percent
FROM (SELECT *, unnest(['abc', 'xyz']) AS scheme, unnest([abc, xyz]) AS item_class FROM item_features)
GROUP BY ALL
