SELECT product_id, category, units_sold, hundredths / 100 AS margin_pct,
       median(units_sold) OVER peers AS median_units,
       median(hundredths) OVER peers / 100 AS median_margin_pct
FROM (
  SELECT product_id, category, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
         round((10000 * (price - cost) / price)::DECIMAL(38, 7))::BIGINT AS hundredths
  FROM {{sold}} JOIN (FROM shop_products WHERE price > 0 AND cost IS NOT NULL) USING (product_id)
  GROUP BY ALL
)
WINDOW peers AS (PARTITION BY category)
QUALIFY units_sold > median_units AND margin_pct < median_margin_pct
