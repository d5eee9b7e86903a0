SELECT table_name, column_name, count(row_key) AS row_count,
       row_count - count(nullif(value, '')) AS null_count,
       count(DISTINCT nullif(value, '')) AS distinct_values,
       CASE WHEN column_name NOT IN (
         'signup_date', 'price', 'cost', 'order_date', 'shipping_cost',
         'quantity', 'unit_price', 'discount'
       ) THEN coalesce(sum(length(value)), 0)::BIGINT END AS total_chars
FROM {{cells}}
GROUP BY table_name, column_name
