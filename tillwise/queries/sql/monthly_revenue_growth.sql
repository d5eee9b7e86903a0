WITH valued_lines AS {{sold}}
SELECT * FROM {{growth}}
ORDER BY year_month
