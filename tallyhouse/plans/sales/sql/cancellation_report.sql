-- uses: late_cancellations
SELECT count(*) AS cancellations, count(purchase_ts) AS matched,
       count(*) - count(purchase_ts) AS unmatched,
       count(*) FILTER (open_purchases > 1) AS ambiguous,
       count(*) FILTER (spans_months) AS ambiguous_across_months,
       coalesce(fsum(quantity * price) FILTER (purchase_ts IS NOT NULL), 0) AS cancelled_revenue,
       cancelled_revenue
           / (SELECT sum(amount) FROM distinct_lines WHERE is_product AND quantity > 0 AND price > 0)
           AS cancelled_share,
       (SELECT count(*) FROM late_cancellations) AS late_purchases,
       (SELECT coalesce(fsum(quantity * price), 0) FROM late_cancellations) AS late_revenue
FROM match_cancellations
