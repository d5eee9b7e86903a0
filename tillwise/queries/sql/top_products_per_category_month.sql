SELECT year_month, category,
       row_number() OVER (PARTITION BY year_month, category ORDER BY earned DESC, product_id)
         AS position,
       product_id, earned::DOUBLE AS revenue
FROM (
  SELECT strftime(order_date, '%Y-%m') AS year_month, category, product_id,
         round(coalesce(sum(value), 0), 2) AS earned
  FROM {{sold}} JOIN shop_products USING (product_id)
  WHERE order_date IS NOT NULL
  GROUP BY ALL
)
QUALIFY position <= 3
