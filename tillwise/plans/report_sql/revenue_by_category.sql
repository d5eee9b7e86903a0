-- Orders, units, revenue and share of revenue per category.
-- An order counts once in every category that it touches.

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
category_sales AS (
  SELECT category, sum(units) AS units_sold, sum(revenue) AS revenue
  FROM product_sales JOIN products USING (product_id)
  GROUP BY category
),
-- Only the count of orders needs single lines, and of those only the keys.
order_counts AS (
  SELECT category, count(DISTINCT order_id) AS total_orders
  FROM order_items JOIN products USING (product_id) JOIN orders USING (order_id)
  WHERE status IN ('Delivered', 'Shipped')
  GROUP BY category
),
categories AS (
  SELECT s.*, total_orders FROM category_sales s JOIN order_counts c ON s.category <=> c.category
)
SELECT
  category, total_orders, units_sold,
  round(revenue, 2) AS total_revenue,
  round((revenue * 100000 DIV nullif(overall, 0)) * 0.001, 2) AS revenue_share_pct
FROM (SELECT *, sum(revenue) OVER () AS overall FROM categories)
ORDER BY total_revenue DESC NULLS LAST, category
