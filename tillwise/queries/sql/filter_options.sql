SELECT * FROM (
  SELECT 'region' AS dimension, region AS value FROM shop_customers
  UNION SELECT 'category', category FROM shop_products
  UNION SELECT 'min_date', min(order_date)::VARCHAR FROM shop_orders
  UNION SELECT 'max_date', max(order_date)::VARCHAR FROM shop_orders
)
WHERE value IS NOT NULL
ORDER BY dimension, value
