WITH nulls AS (
  SELECT table_name, row_key AS record_key, column_name FROM {{cells}}
  WHERE row_key IS NOT NULL AND value IS NULL
),
links AS (
  SELECT 'orders' AS table_name, order_id AS record_key, 'customer_id' AS column_name,
         'customers' AS parent, customer_id AS parent_key
  FROM shop_orders
  UNION ALL SELECT 'order_items', order_item_id, 'order_id', 'orders', order_id FROM shop_order_items
  UNION ALL SELECT 'order_items', order_item_id, 'product_id', 'products', product_id FROM shop_order_items
),
known(parent, parent_key) AS (SELECT DISTINCT table_name, row_key FROM {{cells}}),
filled AS (FROM known EXCEPT SELECT table_name, record_key FROM nulls),
kept AS (
  FROM filled
  EXCEPT
  SELECT table_name, record_key FROM links ANTI JOIN filled USING (parent, parent_key)
),
faults AS (
  SELECT *, 1 AS rank, 'null_value' AS reason FROM nulls
  UNION ALL
  SELECT table_name, record_key, column_name, 2, 'unknown_parent'
  FROM links ANTI JOIN known USING (parent, parent_key)
  UNION ALL
  SELECT table_name, record_key, column_name, 3, 'rejected_parent'
  FROM links ANTI JOIN kept USING (parent, parent_key)
)
SELECT f.table_name, record_key, reason, f.column_name
FROM faults f JOIN information_schema.columns c
  ON c.table_name = 'shop_' || f.table_name AND c.column_name = f.column_name
QUALIFY row_number() OVER (PARTITION BY f.table_name, record_key ORDER BY rank, ordinal_position) = 1
