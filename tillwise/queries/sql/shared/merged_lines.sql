SELECT order_id, quantity, value FROM {{lines}} ANTI JOIN order_feed USING (order_id)
UNION ALL
SELECT order_id, quantity, value FROM {{latest_events}} JOIN {{event_lines}} USING (event_id)
