WITH cohorts AS (
  SELECT date_trunc('month', signup_date) AS start, count(*) AS signups
  FROM shop_customers GROUP BY ALL
),
grid AS (
  SELECT *, strftime(start, '%Y-%m') AS cohort_month, unnest(range(12)) AS period_number
  FROM cohorts
)
SELECT g.cohort_month, g.period_number, signups,
       count(DISTINCT customer_id) FILTER (a.period_number = g.period_number) AS active_customers,
       count(DISTINCT customer_id) AS converted_customers,
       round((100 * active_customers / signups)::DECIMAL(38, 9), 1)::DOUBLE AS retention_pct
FROM grid g LEFT JOIN {{signup_periods}} a
  ON a.cohort_month = g.cohort_month AND a.period_number BETWEEN 0 AND g.period_number
WHERE start + to_months(g.period_number) < '2026-01-01'
GROUP BY g.cohort_month, g.period_number, signups
