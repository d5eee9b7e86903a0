SELECT order_item_id, order_id, customer_id, product_id,
       strftime(order_date, '%Y-%m') AS year_month, value::DOUBLE AS revenue
FROM {{sold}}
