SELECT month, sum(line_revenue)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders
FROM {{selected}} GROUP BY ALL
ORDER BY month
