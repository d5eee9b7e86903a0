WITH uses AS (
  SELECT 'orders.customer_id' AS foreign_key, customer_id AS key,
         key NOT IN (SELECT customer_id FROM shop_customers) AS orphan
  FROM shop_orders
  UNION ALL
  SELECT 'order_items.order_id', order_id, order_id NOT IN (SELECT order_id FROM shop_orders)
  FROM shop_order_items
  UNION ALL
  SELECT 'order_items.product_id', product_id,
         product_id NOT IN (SELECT product_id FROM shop_products)
  FROM shop_order_items
)
SELECT name AS foreign_key, count(uses.foreign_key) AS child_rows,
       child_rows - count(key) AS null_refs, count(key) FILTER (orphan) AS orphan_rows,
       count(DISTINCT key) FILTER (orphan) AS missing_keys
FROM unnest(['orders.customer_id', 'order_items.order_id', 'order_items.product_id']) AS t(name)
LEFT JOIN uses ON uses.foreign_key = name
GROUP BY name
