FROM (
  SELECT cohort_month, 'period_' || period_number AS cell, retention_pct FROM {{cohort_retention}}
)
PIVOT (max(retention_pct) FOR cell IN (
  'period_0', 'period_1', 'period_2', 'period_3', 'period_4', 'period_5',
  'period_6', 'period_7', 'period_8', 'period_9', 'period_10', 'period_11'
))
ORDER BY cohort_month
