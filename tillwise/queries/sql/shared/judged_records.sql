-- The export's records with the reason why a load turns them away, if any.
SELECT *, coalesce(fault, CASE WHEN row_number() OVER turn > 1 THEN 'repeated_key' END) AS reason
FROM {{export_records}}
WINDOW turn AS (PARTITION BY table_name, f[1], fault ORDER BY file_name, line_no, line_id)
