SELECT * FROM {{merged_orders}} JOIN {{merged_lines}} USING (order_id)
WHERE status IN ('Delivered', 'Shipped')
