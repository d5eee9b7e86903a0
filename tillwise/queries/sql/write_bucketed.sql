SELECT strftime(order_date, '%Y-%m') AS order_month, count(DISTINCT o.order_id) AS orders,
       count(order_item_id) AS lines,
       count(*) FILTER (order_item_id IS NULL) AS orders_without_lines,
       count(*) FILTER (o.order_id IS NULL) AS unmatched_lines,
       round(coalesce(sum(value) FILTER (status IN ('Delivered', 'Shipped')), 0), 2)::DOUBLE AS revenue
FROM shop_orders o FULL JOIN {{lines}} i ON o.order_id = i.order_id
GROUP BY ALL
