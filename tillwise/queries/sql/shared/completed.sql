SELECT * FROM shop_orders WHERE status IN ('Delivered', 'Shipped')
