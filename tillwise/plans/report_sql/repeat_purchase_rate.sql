-- The share of buyers who ordered more than once, with mean and largest order counts.
WITH totals AS (
  SELECT count(*) AS buyers, count_if(n > 1) AS repeaters, sum(n) AS orders, max(n) AS most
  FROM (
    SELECT count(*) AS n
    FROM orders
    WHERE status IN ('Delivered', 'Shipped') AND customer_id IS NOT NULL
    GROUP BY customer_id
  )
)
SELECT
  buyers AS total_customers_with_orders,
  repeaters AS repeat_customers,
  round((repeaters * 100000 DIV nullif(buyers, 0)) * 0.001, 2) AS repeat_purchase_rate_pct,
  round((orders * 1000 DIV nullif(buyers, 0)) * 0.001, 2) AS avg_orders_per_customer,
  most AS max_orders_single_customer
FROM totals
