SELECT r_score, f_score, m_score, r_score + f_score + m_score AS rfm_total, rfm_segment,
       count(*) AS customers, sum(monetary)::DOUBLE AS monetary
FROM {{scored_buyers}} GROUP BY ALL
