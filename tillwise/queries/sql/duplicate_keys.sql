SELECT table_name, f[1] AS record_key, count(*) AS occurrences, count(DISTINCT f) AS versions,
       min(line_id) AS first_line_id
FROM {{export_records}}
WHERE fault IS NULL OR fault = 'bad_value'
GROUP BY ALL HAVING occurrences > 1
