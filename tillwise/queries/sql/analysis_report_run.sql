WITH candidates(finding, label, value) AS (
  SELECT 'months_covered', NULL, months_covered::DOUBLE FROM {{revenue_overview}}
  UNION ALL SELECT 'total_revenue', NULL, total_revenue FROM {{revenue_overview}}
  UNION ALL SELECT 'disengaged_customers', NULL, count(*) FROM {{rfm_segments}}
            WHERE rfm_segment IN ('At Risk', 'Lost', 'Needs Attention')
  UNION ALL SELECT 'repeat_rate', NULL, repeat_purchase_rate_pct FROM {{repeat_purchase_rate}}
  UNION ALL SELECT 'best_growth_month', year_month, mom_growth_pct FROM {{monthly_revenue_growth}}
  UNION ALL SELECT 'top_product', product_id, total_revenue FROM {{top_products_by_revenue}}
  UNION ALL SELECT 'top_region', region, total_revenue FROM {{revenue_by_region}}
  UNION ALL SELECT 'top_category', category, total_revenue FROM {{revenue_by_category}}
  UNION ALL SELECT 'top_margin_product', product_id, margin_pct FROM {{top_products_by_margin}}
  UNION ALL SELECT unnest([
    'best_growth_month', 'top_product', 'top_region', 'top_category', 'top_margin_product'
  ]), NULL, NULL
)
SELECT finding, if(value IS NULL, NULL, c.label) AS label, value
FROM candidates c
QUALIFY row_number() OVER (PARTITION BY finding ORDER BY value DESC, c.label) = 1
