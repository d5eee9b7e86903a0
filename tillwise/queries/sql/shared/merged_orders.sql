SELECT * FROM shop_orders ANTI JOIN order_feed USING (order_id)
UNION ALL
SELECT order_id, customer_id, order_date, status, shipping_cost FROM {{latest_events}}
