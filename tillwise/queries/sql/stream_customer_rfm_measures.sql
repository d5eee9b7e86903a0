SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS frequency,
       round(coalesce(sum(value), 0), 2)::DOUBLE AS monetary
FROM {{merged_sold}} WHERE customer_id IS NOT NULL GROUP BY ALL
