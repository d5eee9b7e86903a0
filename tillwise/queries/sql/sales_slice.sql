SELECT order_id, customer_id, order_date, status, order_item_id, product_id, quantity,
       unit_price::DOUBLE AS unit_price, discount::DOUBLE AS discount, category, sub_category,
       price::DOUBLE AS price, cost::DOUBLE AS cost, region, segment,
       line_revenue::DOUBLE AS line_revenue
FROM {{selected}}
