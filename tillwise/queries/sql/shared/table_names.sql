SELECT unnest(['customers', 'products', 'orders', 'order_items']) AS table_name
