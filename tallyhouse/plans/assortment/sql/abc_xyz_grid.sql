-- uses: item_features
SELECT abc, count(*) FILTER (xyz = 'X') AS x_items, count(*) FILTER (xyz = 'Y') AS y_items,
       count(*) FILTER (xyz = 'Z') AS z_items,
       fsum(if(xyz = 'X', revenue_points, 0)) AS x_revenue_percent,
       fsum(if(xyz = 'Y', revenue_points, 0)) AS y_revenue_percent,
       fsum(if(xyz = 'Z', revenue_points, 0)) AS z_revenue_percent
FROM unnest(['A', 'B', 'C']) classes(abc) LEFT JOIN item_features USING (abc)
GROUP BY abc
