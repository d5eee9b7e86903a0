SELECT table_name, column_name, value, count(*) AS row_count
FROM {{cells}}
WHERE row_key IS NOT NULL
  AND column_name IN ('region', 'segment', 'category', 'sub_category', 'status')
GROUP BY ALL
ORDER BY table_name, column_name, row_count DESC, value NULLS FIRST
