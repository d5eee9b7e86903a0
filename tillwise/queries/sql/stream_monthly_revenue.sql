SELECT strftime(order_date, '%Y-%m') AS year_month,
       round(coalesce(sum(value), 0), 2)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders
FROM {{merged_sold}} WHERE order_date IS NOT NULL GROUP BY ALL
