-- uses: judged_lines
SELECT * FROM judged_lines
WHERE period = 'previous' AND coalesce(failed_step, 6) = 6 AND NOT is_excluded
  AND (closed_at IS NULL OR closed_at >= '2010-12-01')
