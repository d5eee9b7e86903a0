WITH buyers AS (
  SELECT customer_id, round(coalesce(sum(value), 0), 2) AS spend
  FROM {{sold}} SEMI JOIN shop_customers USING (customer_id) GROUP BY ALL
)
SELECT decile, count(*) AS customers, min(spend)::DOUBLE AS min_spend,
       max(spend)::DOUBLE AS max_spend, sum(spend)::DOUBLE AS revenue,
       round((100 * sum(spend) / (SELECT nullif(sum(spend), 0) FROM buyers))::DECIMAL(38, 9), 2)
         ::DOUBLE AS revenue_share_pct
FROM (SELECT *, ntile(10) OVER (ORDER BY spend, customer_id) AS decile FROM buyers)
GROUP BY decile
ORDER BY decile
