-- uses: item_features, sales_with_restored_copies as what_if_sales, regrouped_items
SELECT (SELECT count(*) FROM what_if_sales WHERE restored) AS restored_lines,
       (SELECT sum(if(restored, amount, 0)) / sum(amount) FILTER (NOT restored) FROM what_if_sales)
           AS revenue_growth,
       count(*) FILTER (was.abc <> became.abc) AS abc_changed,
       count(*) FILTER (was.xyz <> became.xyz) AS xyz_changed,
       count(*) FILTER (was.item_group <> became.item_group) AS group_changed,
       count(*) FILTER (was.item_group <> 'CZ' AND became.item_group = 'CZ') AS into_cz,
       count(*) FILTER (was.item_group = 'CZ' AND became.item_group <> 'CZ') AS out_of_cz
FROM item_features was JOIN regrouped_items became USING (stock_code)
