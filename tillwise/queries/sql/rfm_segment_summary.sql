SELECT rfm_segment, count(*) AS customers,
       round_even(avg(10 * recency_days), 0) / 10 AS avg_recency,
       round_even(avg(10 * frequency), 0) / 10 AS avg_frequency,
       round_even(sum(100 * monetary)::HUGEINT / (10 * count(monetary)), 0) / 10 AS avg_monetary
FROM {{scored_buyers}}
GROUP BY ALL
ORDER BY customers DESC, rfm_segment
