SELECT category, s.discount::DOUBLE AS discount, count(*) AS lines, sum(quantity)::BIGINT AS units,
       round(sum(value), 2)::DOUBLE AS revenue,
       round(sum(n * unit_price * s.discount), 2)::DOUBLE AS discount_given,
       round(sum(n * (unit_price - cost) * (1 - s.discount)), 2)::DOUBLE AS reported_profit,
       round(sum(value) - sum(n * cost), 2)::DOUBLE AS full_cost_profit,
       count(*) FILTER (value < n * cost) AS loss_lines
FROM (SELECT *, quantity::DECIMAL(20, 0) AS n FROM {{sold}}) s JOIN shop_products USING (product_id)
WHERE value IS NOT NULL AND cost IS NOT NULL
GROUP BY ALL
