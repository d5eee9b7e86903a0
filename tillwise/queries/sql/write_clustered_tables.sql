SELECT strftime(order_date, '%Y-%m') AS order_month, count(order_id) AS orders,
       count(DISTINCT customer_id) AS customers, count(order_item_id) AS lines,
       count(DISTINCT product_id) AS products
FROM (
  SELECT order_date, order_id, customer_id FROM shop_orders
  UNION ALL BY NAME
  SELECT order_date, order_item_id, product_id
  FROM shop_order_items LEFT JOIN shop_orders USING (order_id)
)
GROUP BY ALL
