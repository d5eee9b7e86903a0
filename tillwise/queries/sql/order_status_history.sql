SELECT order_id, row_number() OVER w AS step_no, status, event_time AS valid_from,
       lead(event_time) OVER w AS valid_to
FROM (
  SELECT * FROM {{events}} WHERE status IS NOT NULL
  QUALIFY status IS DISTINCT FROM
    lag(status) OVER (PARTITION BY order_id ORDER BY event_time, event_id)
)
WINDOW w AS (PARTITION BY order_id ORDER BY event_time, event_id)
