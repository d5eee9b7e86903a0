SELECT product_id, name AS product_name, category, sub_category,
       count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS total_units_sold,
       round(sum(value), 2)::DOUBLE AS total_revenue
FROM {{sold}} JOIN shop_products USING (product_id)
GROUP BY ALL
ORDER BY round(sum(value), 2) DESC, product_id LIMIT 10
