SELECT product_id, name AS product_name, category, p.price::DOUBLE AS price, p.cost::DOUBLE AS cost,
       (p.price - p.cost)::DOUBLE AS gross_margin_per_unit,
       round((100 * (p.price - p.cost) / nullif(p.price, 0))::DECIMAL(38, 9), 2)::DOUBLE
         AS margin_pct,
       round(sum(quantity::DECIMAL(20, 0) * (unit_price - p.cost) * (1 - discount)), 2)::DOUBLE
         AS total_gross_profit
FROM {{sold}} JOIN shop_products p USING (product_id)
GROUP BY ALL
ORDER BY margin_pct DESC, product_id LIMIT 10
