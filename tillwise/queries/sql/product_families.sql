WITH RECURSIVE strong AS (
  SELECT product_a AS a, product_b AS b FROM {{product_pair_lift}}
  WHERE 20 * pair_orders >= orders_a + orders_b - pair_orders
),
edges AS (FROM strong UNION ALL SELECT b, a FROM strong),
reach(product_id, other) AS (
  SELECT product_id, product_id FROM shop_products
  UNION SELECT product_id, b FROM reach JOIN edges ON a = other
)
SELECT product_id, min(other) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM edges WHERE a = product_id) AS links
FROM reach GROUP BY product_id
