SELECT order_id, status, event_id AS last_event_id, placed_at, shipped_at, delivered_at,
       floor((epoch_us(delivered_at) - epoch_us(placed_at)) / 1e6)::BIGINT AS seconds_to_deliver
FROM {{latest_events}} JOIN (
  SELECT order_id, min(event_time) FILTER (status = 'Processing') AS placed_at,
         min(event_time) FILTER (status = 'Shipped') AS shipped_at,
         min(event_time) FILTER (status = 'Delivered') AS delivered_at
  FROM {{events}} GROUP BY ALL
) USING (order_id)
