SELECT region, count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT order_id) AS total_orders, round(sum(value), 2)::DOUBLE AS total_revenue,
       round(avg(value)::DECIMAL(38, 9), 2)::DOUBLE AS avg_item_revenue
FROM {{sold}} JOIN shop_customers USING (customer_id)
GROUP BY ALL
ORDER BY total_revenue DESC, region NULLS FIRST
