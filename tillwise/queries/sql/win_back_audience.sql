SELECT address AS email, customer_id, rfm_segment, recency_days, monetary::DOUBLE AS monetary
FROM (SELECT *, lower(trim(email, ' ')) AS address FROM {{scored_buyers}})
WHERE rfm_segment IN ('At Risk', 'Lost') AND address NOT IN ('', 'none@shop.example')
QUALIFY row_number() OVER (PARTITION BY address ORDER BY monetary DESC, customer_id) = 1
