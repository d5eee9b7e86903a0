-- Every record of the export with its fields and its own first fault.
WITH split AS (
  SELECT *,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
      nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
      FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS f
  FROM export_lines
  WHERE line_no > 1 AND line_text <> ''
    AND table_name IN ('customers', 'products', 'orders', 'order_items')
),
typed_fields(table_name, place, kind) AS (
  VALUES ('customers', 4, 'date'), ('products', 5, 'money'), ('products', 6, 'money'),
         ('orders', 3, 'date'), ('orders', 5, 'money'),
         ('order_items', 4, 'count'), ('order_items', 5, 'money'), ('order_items', 6, 'rate')
),
unreadable AS (
  SELECT line_id
  FROM (SELECT line_id, kind, f[place] AS x FROM split JOIN typed_fields USING (table_name))
  WHERE x IS NOT NULL AND NOT CASE kind
    WHEN 'date' THEN regexp_full_match(x, '\d{4}-\d\d-\d\d') AND x NOT LIKE '0000%'
                     AND try_cast(x AS DATE) IS NOT NULL
    WHEN 'count' THEN regexp_full_match(x, '-?\d+') AND try_cast(x AS INTEGER) IS NOT NULL
    WHEN 'money' THEN regexp_full_match(x, '-?0*\d{1,10}(\.\d{1,2})?')
    WHEN 'rate' THEN regexp_full_match(x, '-?0*\d(\.\d{1,4})?')
  END
)
SELECT *,
  CASE WHEN len(f) IS DISTINCT FROM if(table_name = 'orders', 5, 6) THEN 'malformed'
       WHEN f[1] IS NULL THEN 'missing_key'
       WHEN line_id IN (FROM unreadable) THEN 'bad_value' END AS fault
FROM split
