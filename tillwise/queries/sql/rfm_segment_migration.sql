WITH scored_lines AS (
  SELECT * FROM (SELECT *, unnest([DATE '2025-07-01', DATE '2026-01-01']) AS as_of FROM {{sold}})
  WHERE order_date < as_of
),
moves AS (
  SELECT coalesce(max(rfm_segment) FILTER (as_of = '2025-07-01'), 'New') AS from_segment,
         max(rfm_segment) FILTER (as_of = '2026-01-01') AS to_segment
  FROM {{rfm_scores}} GROUP BY customer_id
)
SELECT from_segment, to_segment, count(*) AS customers,
       round((100 * count(*) / sum(count(*)) OVER (PARTITION BY from_segment))::DECIMAL(38, 9), 2)
         ::DOUBLE AS share_pct
FROM moves GROUP BY from_segment, to_segment
