SELECT event_time::DATE AS event_day, region, count(DISTINCT event_id) AS shipments,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(round(value, 2)), 0)::DOUBLE AS shipped_value
FROM {{events}}
LEFT JOIN {{event_lines}} USING (event_id)
LEFT JOIN shop_customers USING (customer_id)
WHERE status = 'Shipped' AND NOT late
GROUP BY ALL
