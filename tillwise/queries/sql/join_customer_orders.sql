SELECT order_id, customer_id, region, strftime(signup_date, '%Y-%m') AS cohort_month,
       date_diff('month', signup_date, order_date) AS period_number,
       order_date - signup_date AS days_since_signup
FROM {{completed}} JOIN shop_customers USING (customer_id)
