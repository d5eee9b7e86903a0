SELECT table_name, row_key AS record_key, column_name, value
FROM {{cells}}
WHERE row_key IS NOT NULL
QUALIFY dense_rank() OVER (PARTITION BY table_name ORDER BY row_key) <= 5
