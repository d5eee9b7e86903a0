WITH months AS (
  SELECT strftime(s.order_date, '%Y-%m') AS year_month,
         round(coalesce(sum(s.value), 0), 2) AS reported,
         count(*) FILTER (d.month IS NULL) AS hidden_lines,
         round(coalesce(sum(s.value) FILTER (d.month IS NULL), 0), 2) AS hidden,
         coalesce(sum(d.line_revenue), 0) AS visible
  FROM {{sold}} s LEFT JOIN {{shown}} d USING (order_item_id)
  WHERE s.order_date IS NOT NULL
  GROUP BY ALL
)
SELECT year_month, reported::DOUBLE AS report_revenue, hidden_lines,
       hidden::DOUBLE AS hidden_revenue, visible::DOUBLE AS dashboard_revenue,
       (visible + hidden - reported)::DOUBLE AS rounding_gap
FROM months
