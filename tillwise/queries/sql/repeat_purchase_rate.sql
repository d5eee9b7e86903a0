SELECT count(*) AS total_customers_with_orders, count(*) FILTER (n > 1) AS repeat_customers,
       round(avg(if(n > 1, 100, 0))::DECIMAL(38, 9), 2)::DOUBLE AS repeat_purchase_rate_pct,
       round(avg(n)::DECIMAL(38, 9), 2)::DOUBLE AS avg_orders_per_customer,
       max(n) AS max_orders_single_customer
FROM {{order_counts}}
