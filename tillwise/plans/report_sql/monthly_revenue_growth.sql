-- Revenue per month, and its growth over the nearest earlier month that had sales.
-- DIV cuts a quotient off after three places, so that ROUND is the only rounding.
WITH order_values AS (
  SELECT order_id, sum(value) AS value, count(value) AS priced_lines
  FROM (SELECT order_id, quantity * unit_price * (1 - discount) AS value FROM order_items)
  GROUP BY order_id
),
-- One row per month and one per buyer, for the monthly, regional and RFM reports.
sales AS /* materialized */ (
  SELECT
    month, customer_id, count(*) AS orders, max(order_date) AS last_order,
    sum(value) AS value, sum(priced_lines) AS priced_lines
  FROM (SELECT *, trunc(order_date, 'month') AS month FROM orders) JOIN order_values USING (order_id)
  WHERE status IN ('Delivered', 'Shipped')
  GROUP BY GROUPING SETS (month, customer_id)
),
months AS (
  SELECT month, round(value, 2) AS revenue FROM sales WHERE month IS NOT NULL
)
SELECT
  date_format(month, 'yyyy-MM') AS year_month,
  revenue AS monthly_revenue,
  previous AS prev_month_revenue,
  round(((revenue - previous) * 100000 DIV nullif(previous, 0)) * 0.001, 2) AS mom_growth_pct
FROM (SELECT *, lag(revenue) OVER (ORDER BY month) AS previous FROM months)
ORDER BY month
