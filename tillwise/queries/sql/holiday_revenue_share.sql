WITH years AS (
  SELECT year(order_date) AS year, category, round(coalesce(sum(value), 0), 2) AS whole,
         round(coalesce(sum(value) FILTER (month(order_date) >= 11), 0), 2) AS holiday
  FROM {{sold}} JOIN shop_products USING (product_id)
  WHERE order_date IS NOT NULL
  GROUP BY ALL
)
SELECT y.year, y.category, y.whole::DOUBLE AS revenue, y.holiday::DOUBLE AS holiday_revenue,
       round((100 * y.holiday / nullif(y.whole, 0))::DECIMAL(38, 9), 2)::DOUBLE
         AS holiday_share_pct,
       round((100 * (y.holiday - b.holiday) / nullif(b.holiday, 0))::DECIMAL(38, 9), 2)::DOUBLE
         AS holiday_growth_pct
FROM years y LEFT JOIN years b ON b.year = y.year - 1 AND b.category IS NOT DISTINCT FROM y.category
