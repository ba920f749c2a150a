-- uses: history_users
WITH span AS (
    SELECT min(deposits) - if(min(deposits) = max(deposits), 0.5, 0) AS low,
           if(min(deposits) = max(deposits), 1, max(deposits) - min(deposits)) AS width
    FROM history_users
),
bins AS (SELECT *, unnest(range(1, 81))::INTEGER AS bin FROM span WHERE low IS NOT NULL)
SELECT bin, low + width * (bin - 1) / 80 AS lower_edge, low + width * bin / 80 AS upper_edge,
       (SELECT count(*) FROM history_users
        WHERE (deposits - low) * 80 >= width * (bin - 1)
          AND ((deposits - low) * 80 < width * bin OR bin = 80)) AS users
FROM bins
