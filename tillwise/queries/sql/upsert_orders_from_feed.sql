SELECT order_id, customer_id, order_date, status, shipping_cost::DOUBLE AS shipping_cost,
       coalesce(n, 0) AS line_count, coalesce(quantities, 0)::BIGINT AS units,
       CASE WHEN order_id NOT IN (SELECT order_id FROM order_feed) THEN 'kept'
            WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'updated'
            ELSE 'inserted' END AS change
FROM {{merged_orders}} LEFT JOIN (
  SELECT order_id, count(*) AS n, sum(quantity) AS quantities FROM {{merged_lines}} GROUP BY ALL
) USING (order_id)
