-- The sold lines that the unfiltered dashboard shows.
SELECT s.*, p.name AS product_name, category, sub_category, price, cost, region, segment,
       strftime(order_date, '%Y-%m') AS month, round(value, 2) AS line_revenue
FROM {{sold}} s JOIN shop_products p USING (product_id) JOIN shop_customers USING (customer_id)
WHERE order_date IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL
