SELECT product_name, category, sum(line_revenue)::DOUBLE AS revenue
FROM {{selected}} GROUP BY product_id, product_name, category
ORDER BY sum(line_revenue) DESC, product_id LIMIT 10
