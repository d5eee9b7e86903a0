-- Order items with their exact value.
SELECT *, quantity::DECIMAL(20, 0) * unit_price * (1 - discount)::DECIMAL(6, 4) AS value
FROM shop_order_items
