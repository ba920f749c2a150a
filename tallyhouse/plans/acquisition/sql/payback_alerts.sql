-- uses: cumulative_roi_curve
WITH cohorts AS (
    SELECT cohort.*,
           (SELECT min(life_week) FROM cumulative_roi_curve curve
            WHERE curve.channel = cohort.channel AND curve.cohort_week = cohort.cohort_week
              AND horizon_days = 364 AND round(roi_percent, 10) >= 0) AS payback_week,
           (((SELECT date_trunc('week', max(session_start))::DATE FROM app_visits) - cohort_week) / 7)
               ::INTEGER AS observed_weeks
    FROM weekly_cohorts cohort
)
SELECT *, coalesce(cac, 0) > 0 AND observed_weeks > 6 AND coalesce(payback_week, 7) > 6 AS alert
FROM cohorts
