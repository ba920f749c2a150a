-- uses: stable_pairs
WITH RECURSIVE links (item, other) AS (
    SELECT c_item, a_item FROM stable_pairs UNION SELECT a_item, c_item FROM stable_pairs
),
reachable (stock_code, item) AS (
    SELECT item, item FROM links
    UNION
    SELECT stock_code, other FROM reachable JOIN links USING (item)
)
SELECT stock_code, abc, group_id, count(*) OVER (PARTITION BY group_id) AS group_items,
       fsum(revenue) OVER (PARTITION BY group_id) AS group_revenue
FROM (SELECT stock_code, min(item) AS group_id FROM reachable GROUP BY ALL)
JOIN main_abc USING (stock_code)
