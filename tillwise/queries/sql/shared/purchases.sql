-- Completed orders that have a date and name a customer.
SELECT *, date_trunc('month', order_date)::DATE AS month
FROM {{completed}}
WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
