WITH bought AS {{purchases}},
calendar AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS shown FROM bought
),
standing AS (
  SELECT shown, customer_id, count(*) AS orders, min(month) = shown AS is_new,
         max(month) = shown AS active, bool_or(month + INTERVAL 1 MONTH = shown) AS was_active
  FROM calendar JOIN bought ON month <= shown
  GROUP BY shown, customer_id
)
SELECT strftime(shown, '%Y-%m') AS year_month, count(*) FILTER (active) AS active_buyers,
       count(*) FILTER (is_new) AS new_buyers,
       count(*) FILTER (active AND was_active) AS retained_buyers,
       count(*) FILTER (active AND NOT was_active AND NOT is_new) AS reactivated_buyers,
       count(*) FILTER (was_active AND NOT active) AS lapsed_buyers,
       round(avg(if(orders > 1, 100, 0))::DECIMAL(38, 9), 2)::DOUBLE AS repeat_rate_pct
FROM standing GROUP BY shown
