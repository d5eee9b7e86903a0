WITH members AS {{baskets}},
twos AS (
  SELECT order_id, x.product_id AS a, y.product_id AS b
  FROM members x JOIN members y USING (order_id) WHERE a < b
  QUALIFY count(*) OVER (PARTITION BY a, b) >= 5
),
threes AS (
  SELECT order_id, a, x.b, y.b AS c
  FROM twos x JOIN twos y USING (order_id, a) WHERE x.b < y.b
  QUALIFY count(*) OVER (PARTITION BY a, x.b, y.b) >= 5
),
occurrences AS (
  SELECT [a, b] AS items FROM twos
  UNION ALL SELECT [a, b, c] FROM threes
  UNION ALL SELECT [a, b, x.c, y.c] FROM threes x JOIN threes y USING (order_id, a, b)
            WHERE x.c < y.c
)
SELECT array_to_string(items, ',') AS bundle, len(items) AS bundle_size, count(*) AS orders
FROM occurrences GROUP BY items HAVING count(*) >= 5
