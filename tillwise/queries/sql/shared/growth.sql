-- The monthly report over the caller's valued_lines.
SELECT year_month, revenue::DOUBLE AS monthly_revenue, previous::DOUBLE AS prev_month_revenue,
       round((100 * (revenue - previous) / nullif(previous, 0))::DECIMAL(38, 9), 2)::DOUBLE
         AS mom_growth_pct
FROM (
  SELECT *, lag(revenue) OVER (ORDER BY year_month) AS previous
  FROM (
    SELECT strftime(order_date, '%Y-%m') AS year_month, round(sum(value), 2) AS revenue
    FROM valued_lines WHERE order_date IS NOT NULL GROUP BY ALL
  )
)
ORDER BY year_month
