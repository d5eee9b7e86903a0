WITH accepted AS MATERIALIZED (SELECT * FROM {{judged_records}} WHERE reason IS NULL),
valued_lines AS (
  SELECT try_cast(o.f[3] AS DATE) AS order_date,
         try_cast(i.f[4] AS DECIMAL(20, 0)) * try_cast(i.f[5] AS DECIMAL(12, 2))
           * (1 - try_cast(i.f[6] AS DECIMAL(5, 4))) AS value
  FROM accepted o JOIN accepted i ON i.f[2] = o.f[1]
  WHERE o.table_name = 'orders' AND i.table_name = 'order_items'
    AND o.f[4] IN ('Delivered', 'Shipped')
)
SELECT * FROM {{growth}}
