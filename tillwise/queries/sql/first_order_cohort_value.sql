WITH history AS (
  SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_day
  FROM {{sold}} WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
),
periods AS (
  SELECT strftime(first_day, '%Y-%m') AS cohort_month,
         date_diff('month', first_day, order_date) AS period_number,
         count(DISTINCT customer_id) AS active_customers, coalesce(sum(value), 0) AS earned
  FROM history GROUP BY ALL
)
SELECT cohort_month, period_number, first(active_customers) OVER w AS cohort_size, active_customers,
       round(earned, 2)::DOUBLE AS revenue,
       round((sum(earned) OVER w / cohort_size)::DECIMAL(38, 9), 2)::DOUBLE AS cumulative_value
FROM periods WINDOW w AS (PARTITION BY cohort_month ORDER BY period_number)
