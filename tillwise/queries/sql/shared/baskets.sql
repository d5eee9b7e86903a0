SELECT DISTINCT order_id, product_id FROM {{sold}} SEMI JOIN shop_products USING (product_id)
