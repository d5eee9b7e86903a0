WITH sales AS (
  SELECT date_trunc('month', order_date)::DATE AS month, product_id, sum(quantity) AS units,
         sum(quantity::DECIMAL(20, 0) * unit_price) AS gross, sum(value) AS revenue
  FROM {{sold}} WHERE order_date IS NOT NULL AND value IS NOT NULL
  GROUP BY ALL
),
paired AS (
  SELECT coalesce(now.month, (old.month + INTERVAL 1 MONTH)::DATE) AS month,
         now.revenue, old.revenue AS old_revenue,
         coalesce(now.gross, 0) - coalesce(old.gross, 0) AS gross_change,
         coalesce(now.units > 0 AND old.units > 0, false) AS continues,
         (now.units - old.units) * (old.gross * 100)::HUGEINT AS scaled,
         if(continues, sign(scaled) * ((2 * abs(scaled) + old.units) // (2 * old.units)), 0) AS volume_cents
  FROM sales now FULL JOIN sales old
    ON now.month = old.month + INTERVAL 1 MONTH AND now.product_id IS NOT DISTINCT FROM old.product_id
),
calendar AS (
  SELECT unnest(generate_series(min(month) + INTERVAL 1 MONTH, max(month), INTERVAL 1 MONTH))::DATE AS month
  FROM sales
),
effects AS (
  SELECT month,
         round(coalesce(sum(revenue), 0), 2) - round(coalesce(sum(old_revenue), 0), 2) AS change,
         coalesce(sum(volume_cents), 0)::DECIMAL(30, 0) * 0.01 AS volume,
         coalesce(sum(gross_change) FILTER (continues), 0) AS continued,
         coalesce(sum(gross_change) FILTER (NOT continues), 0) AS assortment
  FROM calendar LEFT JOIN paired USING (month)
  GROUP BY month
)
SELECT strftime(month, '%Y-%m') AS year_month, change::DOUBLE AS revenue_change,
       volume::DOUBLE AS volume_effect, (continued - volume)::DOUBLE AS price_effect,
       assortment::DOUBLE AS assortment_effect,
       (change - continued - assortment)::DOUBLE AS discount_effect
FROM effects
