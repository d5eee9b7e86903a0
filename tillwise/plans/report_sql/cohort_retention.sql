-- Per signup month, the buyers active in each of the first twelve months,
-- as a percentage of those active in the signup month itself.
WITH buyer_months AS (
  SELECT DISTINCT customer_id, trunc(order_date, 'month') AS month
  FROM orders
  WHERE status IN ('Delivered', 'Shipped')
),
activity AS (
  SELECT
    date_format(signup_date, 'yyyy-MM') AS cohort_month,
    bigint(months_between(month, trunc(signup_date, 'month'))) AS period_number,
    count(*) AS active_customers
  FROM buyer_months JOIN customers USING (customer_id)
  GROUP BY ALL
),
sized AS (
  SELECT
    *,
    max(if(period_number = 0, active_customers, NULL)) OVER (PARTITION BY cohort_month)
      AS cohort_size
  FROM activity
  WHERE period_number BETWEEN 0 AND 11
)
SELECT
  cohort_month, cohort_size, period_number, active_customers,
  round((active_customers * 10000 DIV cohort_size) * 0.01, 1) AS retention_pct
FROM sized
WHERE cohort_size IS NOT NULL
ORDER BY cohort_month, period_number
