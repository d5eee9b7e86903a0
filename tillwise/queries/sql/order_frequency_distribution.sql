SELECT n AS order_count, count(*) AS num_customers FROM {{order_counts}} GROUP BY n
ORDER BY n
