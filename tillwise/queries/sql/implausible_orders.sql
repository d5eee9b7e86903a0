SELECT * FROM (
  SELECT order_id, 'before_signup' AS rule
  FROM shop_orders JOIN shop_customers USING (customer_id) WHERE order_date < signup_date
  UNION SELECT order_id, 'no_lines' FROM shop_orders ANTI JOIN shop_order_items USING (order_id)
  UNION SELECT order_id, 'repeated_product' FROM shop_order_items
        GROUP BY order_id HAVING count(product_id) > count(DISTINCT product_id)
  UNION SELECT order_id, 'bad_quantity' FROM shop_order_items WHERE quantity <= 0
  UNION SELECT order_id, 'bad_discount' FROM shop_order_items WHERE discount < 0 OR discount > 1
  UNION SELECT order_id, 'unknown_status' FROM shop_orders
        WHERE status NOT IN ('Processing', 'Shipped', 'Delivered', 'Cancelled', 'Returned')
) SEMI JOIN shop_orders USING (order_id)
