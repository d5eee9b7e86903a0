WITH calendar AS (
  SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
  FROM shop_orders
),
days AS (
  SELECT day, count(order_id) AS orders,
         CASE WHEN month(day) >= 11 THEN 3 WHEN month(day) BETWEEN 6 AND 8 THEN 1.4
              WHEN month(day) = 1 THEN 1.3 ELSE 1 END::DOUBLE AS weight
  FROM calendar LEFT JOIN shop_orders ON order_date = day
  GROUP BY day
)
SELECT day, weight, weight / sum(weight) OVER () AS probability, orders,
       probability * sum(orders) OVER () AS expected_orders
FROM days
