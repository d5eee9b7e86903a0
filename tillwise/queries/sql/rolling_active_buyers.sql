WITH bought AS {{purchases}},
calendar AS (
  SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
  FROM bought
)
SELECT day, count(DISTINCT customer_id) FILTER (order_date = day) AS buyers_1d,
       count(DISTINCT customer_id) FILTER (order_date > day - 30) AS buyers_30d,
       count(DISTINCT customer_id) AS buyers_90d
FROM calendar LEFT JOIN bought ON order_date <= day AND order_date > day - 90
GROUP BY day
ORDER BY day
