-- Every stored value as text. Each column also has one keyless cell, so that none goes missing.
WITH blank(nothing) AS (VALUES (1))
FROM (SELECT 'customers' AS table_name, customer_id AS row_key, COLUMNS(t.*)::VARCHAR
      FROM shop_customers t FULL JOIN blank ON false)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_key))))
UNION ALL
FROM (SELECT 'products' AS table_name, product_id AS row_key, COLUMNS(t.*)::VARCHAR
      FROM shop_products t FULL JOIN blank ON false)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_key))))
UNION ALL
FROM (SELECT 'orders' AS table_name, order_id AS row_key, COLUMNS(t.*)::VARCHAR
      FROM shop_orders t FULL JOIN blank ON false)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_key))))
UNION ALL
FROM (SELECT 'order_items' AS table_name, order_item_id AS row_key, COLUMNS(t.*)::VARCHAR
      FROM shop_order_items t FULL JOIN blank ON false)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_key))))
