-- Buyers, orders, revenue and mean line revenue per region.
-- Rolling lines up to orders and then to buyers makes every count a distinct count.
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
buyers AS /* materialized */ (
  SELECT
    customer_id, name, region, segment, orders, last_order, value, priced_lines,
    row_number() OVER (PARTITION BY customer_id ORDER BY customer_id) > 1 AS is_repeated
  FROM sales JOIN customers USING (customer_id)
)
SELECT
  region,
  count(*) AS total_customers,
  sum(orders) AS total_orders,
  round(sum(value), 2) AS total_revenue,
  round((sum(value) * 1000 DIV nullif(sum(priced_lines), 0)) * 0.001, 2) AS avg_item_revenue
FROM buyers
GROUP BY region
ORDER BY total_revenue DESC NULLS LAST, region
