SELECT coalesce(sum(line_revenue), 0)::DOUBLE AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       round((total_revenue / greatest(total_orders, 1))::DECIMAL(38, 9), 2)::DOUBLE
         AS avg_order_value,
       count(DISTINCT customer_id) AS active_customers
FROM {{selected}}
