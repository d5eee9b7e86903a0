WITH entries AS (
  SELECT product_id, quantity, event_time::DATE - unnest(range(7))::INTEGER AS window_start
  FROM {{events}} JOIN {{event_lines}} USING (event_id)
  WHERE status = 'Shipped' AND NOT late AND product_id IS NOT NULL AND quantity > 0
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY units DESC, product_id) AS position,
       product_id, units
FROM (SELECT window_start, product_id, sum(quantity)::BIGINT AS units FROM entries GROUP BY ALL)
QUALIFY position <= 10
