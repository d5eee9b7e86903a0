WITH on_time AS (SELECT * FROM {{events}} WHERE NOT late),
placed AS (
  SELECT order_id, min(event_time) AS placed_at, placed_at + INTERVAL 72 HOURS AS deadline
  FROM on_time WHERE status = 'Processing' GROUP BY order_id
)
SELECT * FROM placed
WHERE deadline + INTERVAL 24 HOURS < (SELECT max(event_time) FROM on_time)
  AND NOT EXISTS (
    FROM on_time e
    WHERE e.order_id = placed.order_id AND event_time <= deadline
      AND status IN ('Shipped', 'Delivered', 'Cancelled', 'Returned')
  )
