SELECT customer_id, count(*) AS purchase_days, median(gap) AS median_gap_days,
       max(gap) AS max_gap_days, DATE '2026-01-01' - max(order_date) AS recency_days,
       recency_days > max_gap_days AS overdue
FROM (
  SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
  FROM (SELECT DISTINCT customer_id, order_date FROM {{purchases}})
)
GROUP BY customer_id HAVING purchase_days > 1
