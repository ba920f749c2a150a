-- uses: main_abc
SELECT was AS previous_abc, became AS current_abc,
       (SELECT count(*) FROM main_abc item
        WHERE was IN (item.previous_abc, 'total') AND became IN (item.abc, 'total')) AS item_count
FROM (SELECT was, unnest(['A', 'B', 'C', 'total']) AS became
      FROM unnest(['A', 'B', 'C', 'not_sold', 'total']) classes(was))
