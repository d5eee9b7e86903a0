WITH controls(report, figures) AS (
  SELECT 'monthly_revenue_growth', list(monthly_revenue) FROM {{monthly_revenue_growth}}
  UNION ALL SELECT 'top_products_by_revenue', list(total_revenue) FROM {{top_products_by_revenue}}
  UNION ALL SELECT 'top_products_by_margin', list(total_gross_profit)
            FROM {{top_products_by_margin}}
  UNION ALL SELECT 'revenue_by_region', list(total_revenue) FROM {{revenue_by_region}}
  UNION ALL SELECT 'revenue_by_category', list(total_revenue) FROM {{revenue_by_category}}
  UNION ALL SELECT 'rfm_segments', list(monetary) FROM {{rfm_segments}}
  UNION ALL SELECT 'cohort_retention', list(active_customers) FROM {{cohort_retention}}
  UNION ALL SELECT 'repeat_purchase_rate', list(repeat_customers) FROM {{repeat_purchase_rate}}
)
SELECT report, coalesce(len(figures), 0) AS row_count,
       coalesce(list_sum(figures::DECIMAL(38, 2)[]), 0)::DOUBLE AS control_total
FROM controls
