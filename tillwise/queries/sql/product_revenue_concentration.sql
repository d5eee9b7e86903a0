WITH earners AS (
  SELECT product_id, round(sum(value), 2) AS earned
  FROM {{sold}} SEMI JOIN shop_products USING (product_id)
  GROUP BY ALL HAVING earned > 0
),
ranked AS (
  SELECT *, row_number() OVER w AS position, sum(earned) OVER w AS so_far,
         sum(earned) OVER () AS overall
  FROM earners WINDOW w AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, earned::DOUBLE AS revenue, position,
       round((100 * so_far / overall)::DECIMAL(38, 9), 2)::DOUBLE AS cumulative_share_pct,
       CASE WHEN so_far - earned < 0.8 * overall THEN 'A'
            WHEN so_far - earned < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
