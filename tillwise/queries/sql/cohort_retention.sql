WITH activity AS {{signup_periods}}
SELECT cohort_month, cohort_size, period_number, count(DISTINCT customer_id) AS active_customers,
       round((100 * active_customers / cohort_size)::DECIMAL(38, 9), 1)::DOUBLE AS retention_pct
FROM activity JOIN (
  SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size
  FROM activity WHERE period_number = 0 GROUP BY ALL
) USING (cohort_month)
WHERE period_number BETWEEN 0 AND 11
GROUP BY cohort_month, cohort_size, period_number
ORDER BY cohort_month, period_number
