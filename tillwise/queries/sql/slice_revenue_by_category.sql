SELECT category, sum(line_revenue)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units_sold,
       count(DISTINCT order_id) AS orders
FROM {{selected}} GROUP BY ALL
ORDER BY revenue DESC, category
