-- uses: cumulative_roi_curve
PIVOT (SELECT channel, cohort_week, 'week_' || life_week AS week, roi_percent
       FROM cumulative_roi_curve
       WHERE horizon_days = 70 AND life_week BETWEEN 0 AND 9 AND roi_percent IS NOT NULL)
ON week IN (week_0, week_1, week_2, week_3, week_4, week_5, week_6, week_7, week_8, week_9)
USING max(roi_percent)
