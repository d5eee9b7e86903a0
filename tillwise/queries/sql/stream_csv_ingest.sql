SELECT table_name, file_name, count(*) FILTER (fault IS NULL) AS landed,
       count(*) FILTER (fault = 'malformed') AS malformed,
       count(*) FILTER (fault = 'missing_key') AS missing_key,
       count(*) FILTER (fault = 'bad_value') AS bad_value
FROM {{export_records}} GROUP BY ALL
