WITH scored_lines AS (SELECT *, DATE '2026-01-01' AS as_of FROM {{shown}})
SELECT panel, item, revenue::DOUBLE AS revenue, orders, customers, units, avg_order_value
FROM (
  SELECT 'kpi' AS panel, 'all' AS item, coalesce(sum(line_revenue), 0) AS revenue,
         count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
         round((revenue / greatest(orders, 1))::DECIMAL(38, 9), 2)::DOUBLE AS avg_order_value
  FROM scored_lines
  UNION ALL BY NAME
  SELECT 'month' AS panel, month AS item, sum(line_revenue) AS revenue,
         count(DISTINCT order_id) AS orders
  FROM scored_lines GROUP BY ALL
  UNION ALL BY NAME
  (SELECT 'product' AS panel, product_id AS item, sum(line_revenue) AS revenue
   FROM scored_lines GROUP BY ALL ORDER BY revenue DESC, item LIMIT 10)
  UNION ALL BY NAME
  SELECT 'region' AS panel, region AS item, sum(line_revenue) AS revenue,
         count(DISTINCT order_id) AS orders
  FROM scored_lines GROUP BY ALL
  UNION ALL BY NAME
  SELECT 'category' AS panel, category AS item, sum(line_revenue) AS revenue,
         count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units
  FROM scored_lines GROUP BY ALL
  UNION ALL BY NAME
  SELECT 'rfm' AS panel, rfm_segment AS item, count(*) AS customers
  FROM {{rfm_scores}} GROUP BY ALL
)
