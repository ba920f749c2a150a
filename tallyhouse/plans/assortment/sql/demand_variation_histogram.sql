-- uses: xyz_classes
WITH span AS (
    SELECT min(cv) - if(min(cv) = max(cv), 0.5, 0) AS low,
           if(min(cv) = max(cv), 1, max(cv) - min(cv)) AS width
    FROM xyz_classes
),
bins AS (SELECT *, unnest(range(1, 61))::INTEGER AS bin FROM span WHERE low IS NOT NULL),
edges AS (
    SELECT bin, low + width * (bin - 1) / 60 AS lower_edge, low + width * bin / 60 AS upper_edge FROM bins
)
SELECT *, (SELECT count(*) FROM xyz_classes WHERE cv >= lower_edge AND (cv < upper_edge OR bin = 60))
              AS item_count
FROM edges
