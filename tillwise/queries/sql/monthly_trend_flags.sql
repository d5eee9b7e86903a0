SELECT *, year_month[-2:] IN ('11', '12') AS is_peak,
       coalesce(mom_growth_pct >= 0, true) AS is_growing
FROM {{monthly_revenue_growth}}
ORDER BY year_month
