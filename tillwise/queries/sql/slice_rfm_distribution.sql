WITH scored_lines AS (SELECT *, DATE '2026-01-01' AS as_of FROM {{selected}})
SELECT rfm_segment, count(*) AS customers FROM {{rfm_scores}} GROUP BY ALL
ORDER BY customers DESC, rfm_segment
