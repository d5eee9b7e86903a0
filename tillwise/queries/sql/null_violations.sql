SELECT table_name, column_name, count(row_key) AS row_count,
       count(row_key) FILTER (value IS NULL) AS null_count,
       min(row_key) FILTER (value IS NULL) AS first_key
FROM {{cells}}
WHERE column_name <> table_name[:-2] || '_id'
GROUP BY ALL
