WITH accepted AS (
  SELECT r.table_name, key IS NOT NULL AS taken
  FROM {{judged_records}} r
  LEFT JOIN {{stored_keys}} s ON s.table_name = r.table_name AND key = f[1]
  WHERE reason IS NULL
)
SELECT table_name, row_count AS rows_before, count(*) FILTER (NOT taken) AS appended,
       count(*) FILTER (taken) AS refused, row_count + appended AS rows_after
FROM {{table_row_counts}} LEFT JOIN accepted USING (table_name)
GROUP BY table_name, row_count
