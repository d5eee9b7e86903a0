WITH RECURSIVE folded AS (
  SELECT customer_id, signup_date, nullif(lower(trim(name, ' ')), '') AS name,
         nullif(nullif(lower(trim(email, ' ')), ''), 'none@shop.example') AS email
  FROM shop_customers
),
ties(a, b) AS (
  SELECT customer_id, min(customer_id) OVER (PARTITION BY email) FROM folded WHERE email IS NOT NULL
  UNION
  SELECT customer_id, min(customer_id) OVER (PARTITION BY name, signup_date)
  FROM folded WHERE name IS NOT NULL AND signup_date IS NOT NULL
),
edges AS (FROM ties UNION SELECT b, a FROM ties),
-- Only an account with no smaller neighbour can be the smallest of its group.
reach(customer_id, origin) AS (
  SELECT customer_id, customer_id FROM folded ANTI JOIN ties ON a = customer_id AND b < a
  UNION SELECT b, origin FROM reach JOIN edges ON a = customer_id AND b > origin
)
SELECT *, count(*) OVER (PARTITION BY person_id) AS accounts
FROM (SELECT customer_id, min(origin) AS person_id FROM reach GROUP BY ALL)
