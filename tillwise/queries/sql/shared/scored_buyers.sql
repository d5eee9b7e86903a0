WITH scored_lines AS (SELECT *, DATE '2026-01-01' AS as_of FROM {{sold}})
SELECT * FROM {{rfm_scores}} JOIN shop_customers USING (customer_id)
