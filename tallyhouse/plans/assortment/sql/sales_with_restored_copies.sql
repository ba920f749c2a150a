-- uses: main_sales
SELECT *, false AS restored FROM main_sales
UNION ALL
SELECT *, true FROM judged_lines
WHERE copies > 1 AND invoice_date::DATE BETWEEN '2010-12-10' AND '2011-11-30'
  AND coalesce(failed_step, 6) = 6 AND NOT is_excluded
