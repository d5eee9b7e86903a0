WITH regions AS (
  SELECT region, count(DISTINCT customer_id) AS customers, coalesce(sum(value), 0) AS earned
  FROM shop_customers LEFT JOIN {{sold}} USING (customer_id)
  GROUP BY ALL
),
shares AS (
  SELECT *, 100 * customers / sum(customers) OVER () AS of_customers,
         100 * earned / nullif(sum(earned) OVER (), 0) AS of_revenue
  FROM regions
)
SELECT region, customers, round(earned, 2)::DOUBLE AS revenue,
       round(of_customers::DECIMAL(38, 9), 2)::DOUBLE AS customer_share_pct,
       round(of_revenue::DECIMAL(38, 9), 2)::DOUBLE AS revenue_share_pct,
       round((100 * of_revenue / of_customers)::DECIMAL(38, 9), 2)::DOUBLE AS revenue_index
FROM shares
