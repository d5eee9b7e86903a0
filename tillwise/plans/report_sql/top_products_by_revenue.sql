-- The :top_n products that earn the most. Names are joined after the lines are added up.
-- Distinct orders are counted for the leaders alone.

-- One row per product, for both product rankings and the category report.
WITH product_sales AS /* materialized */ (
  SELECT
    product_id,
    sum(quantity) AS units,
    sum(quantity * unit_price * (1 - discount)) AS revenue,
    sum(quantity * (1 - discount)) FILTER (WHERE unit_price IS NOT NULL) AS paid_units
  FROM order_items JOIN orders USING (order_id)
  WHERE status IN ('Delivered', 'Shipped')
  GROUP BY product_id
),
leaders AS /* materialized */ (
  SELECT product_id, name, category, sub_category, units, round(revenue, 2) AS total_revenue
  FROM product_sales JOIN products USING (product_id)
  ORDER BY total_revenue DESC NULLS LAST, product_id
  LIMIT :top_n
),
order_counts AS (
  SELECT product_id, count(DISTINCT order_id) AS total_orders
  FROM order_items LEFT SEMI JOIN leaders USING (product_id) JOIN orders USING (order_id)
  WHERE status IN ('Delivered', 'Shipped')
  GROUP BY product_id
)
SELECT
  product_id, name AS product_name, category, sub_category,
  total_orders, units AS total_units_sold, total_revenue
FROM leaders JOIN order_counts USING (product_id)
ORDER BY total_revenue DESC NULLS LAST, product_id
LIMIT :top_n
