-- Completed orders with their customer's signup month and the months since.
SELECT customer_id, strftime(signup_date, '%Y-%m') AS cohort_month,
       date_diff('month', signup_date, order_date) AS period_number
FROM {{completed}} JOIN shop_customers USING (customer_id)
