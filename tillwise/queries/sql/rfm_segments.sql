SELECT customer_id, name, region, segment, recency_days, frequency, monetary::DOUBLE AS monetary,
       r_score, f_score, m_score, r_score + f_score + m_score AS rfm_total, rfm_segment
FROM {{scored_buyers}}
