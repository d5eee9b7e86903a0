SELECT order_item_id, product_id, category,
       (value - quantity::DECIMAL(20, 0) * cost * (1 - discount))::DOUBLE AS reported_profit,
       (value - quantity::DECIMAL(20, 0) * cost)::DOUBLE AS full_cost_profit
FROM {{sold}} JOIN shop_products USING (product_id)
