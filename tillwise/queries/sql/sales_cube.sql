SELECT month, region, category, coalesce(sum(line_revenue), 0)::DOUBLE AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers
FROM {{shown}}
GROUP BY CUBE (month, region, category) HAVING count(*) > 0
