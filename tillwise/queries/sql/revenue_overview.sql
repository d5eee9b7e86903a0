SELECT count(*) AS months_covered,
       coalesce(sum(monthly_revenue::DECIMAL(38, 2)), 0)::DOUBLE AS total_revenue
FROM {{monthly_revenue_growth}}
