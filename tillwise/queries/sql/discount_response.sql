SELECT product_id, count(*) AS lines, regr_intercept(quantity, discount) AS base_quantity,
       base_quantity + 0.2 * regr_slope(quantity, discount) AS quantity_at_20_pct
FROM {{sold}} SEMI JOIN shop_products USING (product_id)
WHERE quantity > 0 AND discount >= 0 AND discount < 1
GROUP BY product_id
HAVING lines >= 30 AND count(DISTINCT discount) > 1
