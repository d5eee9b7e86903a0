SELECT table_name, count(key) AS row_count
FROM {{table_names}} LEFT JOIN {{stored_keys}} USING (table_name) GROUP BY ALL
