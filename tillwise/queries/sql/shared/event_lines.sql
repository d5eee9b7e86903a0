SELECT event_id, line.product_id, line.quantity,
       line.quantity::DECIMAL(20, 0) * line.unit_price * (1 - line.discount)::DECIMAL(6, 4) AS value
FROM (SELECT event_id, unnest(order_lines) AS line FROM {{events}})
WHERE line IS NOT NULL
