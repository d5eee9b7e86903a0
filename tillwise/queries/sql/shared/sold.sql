SELECT * FROM {{lines}} JOIN {{completed}} USING (order_id)
