SELECT buyer_type, count(n) AS customers,
       round_even(1000 * count(n) / nullif(sum(count(n)) OVER (), 0), 0) / 10 AS share_pct
FROM (VALUES ('Repeat Buyers', true), ('One-Time', false)) AS kinds(buyer_type, repeats)
LEFT JOIN {{order_counts}} ON repeats = (n > 1)
GROUP BY buyer_type
