WITH buyers AS (
  SELECT list(order_date ORDER BY order_date) AS dates
  FROM {{purchases}} WHERE order_date < '2026-01-01' GROUP BY customer_id
),
durations AS (
  SELECT days, sum(count(*)) OVER (ORDER BY days DESC)::BIGINT AS at_risk,
         count(dates[2]) AS repeated, count(*) - count(dates[2]) AS censored
  FROM (SELECT *, coalesce(dates[2], DATE '2026-01-01') - dates[1] AS days FROM buyers)
  GROUP BY days
)
SELECT *, product(1 - repeated / at_risk) OVER (ORDER BY days) AS survival FROM durations
