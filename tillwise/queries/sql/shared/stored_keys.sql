SELECT 'customers' AS table_name, 'customer_id' AS key_column, customer_id AS key
FROM shop_customers
UNION ALL SELECT 'products', 'product_id', product_id FROM shop_products
UNION ALL SELECT 'orders', 'order_id', order_id FROM shop_orders
UNION ALL SELECT 'order_items', 'order_item_id', order_item_id FROM shop_order_items
