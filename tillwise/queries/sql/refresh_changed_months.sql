SELECT strftime(order_date, '%Y-%m') AS year_month,
       round(coalesce(sum(was), 0), 2)::DOUBLE AS revenue_before,
       round(coalesce(sum(is_now), 0), 2)::DOUBLE AS revenue_after,
       coalesce(bool_or(touched), false) AS refreshed
FROM (
  SELECT order_date, order_id IN (SELECT order_id FROM order_feed) AS touched FROM shop_orders
  UNION ALL BY NAME SELECT order_date, true AS touched FROM {{latest_events}}
  UNION ALL BY NAME SELECT order_date, value AS was FROM {{sold}}
  UNION ALL BY NAME SELECT order_date, value AS is_now FROM {{merged_sold}}
)
WHERE order_date IS NOT NULL
GROUP BY ALL
