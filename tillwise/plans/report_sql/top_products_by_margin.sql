-- The :top_n sold products with the highest catalogue margin, and the profit they made.
-- The discount applies to the cost too, so cost is charged on the units as far as they were paid.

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
)
SELECT
  product_id, name AS product_name, category, price, cost,
  price - cost AS gross_margin_per_unit,
  round((gross_margin_per_unit * 100000 DIV nullif(price, 0)) * 0.001, 2) AS margin_pct,
  round(revenue - paid_units * cost, 2) AS total_gross_profit
FROM product_sales JOIN products USING (product_id)
ORDER BY margin_pct DESC NULLS LAST, product_id
LIMIT :top_n
