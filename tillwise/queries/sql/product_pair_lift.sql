WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM {{baskets}})
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.n AS orders_a, b.n AS orders_b,
       pair_orders / a.n AS confidence_a_to_b, pair_orders / b.n AS confidence_b_to_a,
       (SELECT count(DISTINCT order_id) FROM members) * pair_orders / (a.n * b.n) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, a.n, b.n
HAVING pair_orders >= 3
