-- Scores the buyers in the caller's scored_lines, separately for each of its as_of days.
SELECT *,
  -- The segments in order of precedence, with the scores that each requires.
  CASE
    WHEN r_score = 4 AND f_score >= 3 AND m_score >= 3 THEN 'Champions'
    WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
    WHEN r_score = 4 THEN 'Recent'
    WHEN r_score >= 2 AND m_score >= 3 THEN 'Potential Loyalist'
    WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
    WHEN r_score = 1 AND f_score >= 2 THEN 'Lost'
    ELSE 'Needs Attention'
  END AS rfm_segment
FROM (
  SELECT *,
    ntile(4) OVER (PARTITION BY as_of ORDER BY -recency_days NULLS FIRST, customer_id) AS r_score,
    ntile(4) OVER (PARTITION BY as_of ORDER BY frequency, customer_id) AS f_score,
    ntile(4) OVER (PARTITION BY as_of ORDER BY monetary NULLS FIRST, customer_id) AS m_score
  FROM (
    SELECT as_of, customer_id, min(as_of - order_date) AS recency_days,
           count(DISTINCT order_id) AS frequency, round(sum(value), 2) AS monetary
    FROM scored_lines SEMI JOIN shop_customers USING (customer_id)
    GROUP BY ALL
  )
)
