WITH known AS (SELECT * FROM {{sold}} JOIN shop_products USING (product_id))
SELECT category, count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS units_sold,
       round(sum(value), 2)::DOUBLE AS total_revenue,
       round((100 * sum(value) / (SELECT nullif(sum(value), 0) FROM known))::DECIMAL(38, 9), 2)
         ::DOUBLE AS revenue_share_pct
FROM known
GROUP BY category
ORDER BY total_revenue DESC, category NULLS FIRST
