SELECT count(*) AS n FROM {{completed}} WHERE customer_id IS NOT NULL GROUP BY customer_id
