SELECT product_id, p.price::DOUBLE AS price, p.cost::DOUBLE AS cost,
       (p.price - p.cost)::DOUBLE AS gross_margin_per_unit,
       round((100 * (p.price - p.cost) / nullif(p.price, 0))::DECIMAL(38, 9), 2)::DOUBLE
         AS margin_pct
FROM shop_products p
