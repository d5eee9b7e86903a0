SELECT category, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (status = 'Returned') AS returned_orders,
       count(DISTINCT order_id) FILTER (status = 'Cancelled') AS cancelled_orders,
       round((100 * returned_orders / orders)::DECIMAL(38, 9), 2)::DOUBLE AS return_rate_pct,
       round(coalesce(sum(value) FILTER (status = 'Returned'), 0), 2)::DOUBLE AS returned_value,
       round(coalesce(sum(value) FILTER (status = 'Cancelled'), 0), 2)::DOUBLE AS cancelled_value
FROM {{lines}} JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
GROUP BY category
