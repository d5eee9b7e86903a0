WITH matched AS (
  SELECT filter_id, sum(line_revenue) AS revenue, count(DISTINCT order_id) AS orders,
         count(DISTINCT customer_id) AS customers
  FROM saved_filters JOIN {{shown}}
    ON order_date BETWEEN coalesce(start_date, '-infinity') AND coalesce(end_date, 'infinity')
  WHERE (regions IS NULL OR list_contains(regions, region))
    AND (categories IS NULL OR list_contains(categories, category))
  GROUP BY ALL
)
SELECT filter_id, coalesce(len(regions) = 0 OR len(categories) = 0, false) AS refused,
       if(refused, NULL, coalesce(revenue, 0))::DOUBLE AS total_revenue,
       if(refused, NULL, coalesce(orders, 0)) AS total_orders,
       round((total_revenue / greatest(total_orders, 1))::DECIMAL(38, 9), 2)::DOUBLE
         AS avg_order_value,
       if(refused, NULL, coalesce(customers, 0)) AS active_customers
FROM saved_filters LEFT JOIN matched USING (filter_id)
