SELECT order_id, row_number() OVER (ORDER BY order_date NULLS LAST, order_id) AS position,
       printf('O%06d', position) AS new_order_id
FROM shop_orders
