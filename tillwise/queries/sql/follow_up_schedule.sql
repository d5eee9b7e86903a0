WITH due AS (
  SELECT *, signup_date + after_days AS planned, least(planned, DATE '2025-12-31') AS due_date
  FROM (SELECT *, unnest([30, 60, 90]) AS after_days FROM shop_customers)
  WHERE signup_date IS NOT NULL
)
SELECT customer_id, after_days::BIGINT AS after_days, due_date, due_date < planned AS clamped,
       EXISTS (
         FROM {{completed}} o
         WHERE o.customer_id = due.customer_id AND order_date BETWEEN signup_date AND due_date
       ) AS has_ordered
FROM due
