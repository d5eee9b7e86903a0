-- Every known buyer scored by quartiles of recency (as of :as_of), frequency and spend.
--
-- NTILE over all buyers would sort them in one task. Here each buyer has an entry per measure, and
-- the entries of 4,096 buyers drawn by hash mark the ends of blocks, whatever the ids look like. The
-- sizes of the blocks tell in which of them a quartile ends. Only those are sorted, to find each
-- quartile's last entry, and a buyer's scores follow from comparing with these few cuts.
WITH order_values AS (
  SELECT order_id, sum(value) AS value, count(value) AS priced_lines
  FROM (SELECT order_id, quantity * unit_price * (1 - discount) AS value FROM order_items)
  GROUP BY order_id
),
-- One row per month and one per buyer, for the monthly, regional and RFM reports.
sales AS /* materialized */ (
  SELECT
    month, customer_id, count(*) AS orders, max(order_date) AS last_order,
    sum(value) AS value, sum(priced_lines) AS priced_lines
  FROM (SELECT *, trunc(order_date, 'month') AS month FROM orders) JOIN order_values USING (order_id)
  WHERE status IN ('Delivered', 'Shipped')
  GROUP BY GROUPING SETS (month, customer_id)
),
buyers AS /* materialized */ (
  SELECT
    customer_id, name, region, segment, orders, last_order, value, priced_lines,
    row_number() OVER (PARTITION BY customer_id ORDER BY customer_id) > 1 AS is_repeated
  FROM sales JOIN customers USING (customer_id)
),
measured AS (
  SELECT *, array(datediff(last_order, :as_of), orders, round(value, 2)) AS merits FROM buyers
),
entries AS (
  SELECT customer_id, posexplode(merits) AS (measure, value) FROM measured WHERE NOT is_repeated
),
marks AS (
  SELECT sort_array(collect_list(struct(measure, value, customer_id)))
  FROM (SELECT * FROM entries ORDER BY xxhash64(customer_id), customer_id, measure LIMIT 3 * 4096)
),
blocked AS (
  SELECT
    customer_id, measure, value,
    -- A binary search for the number of marks up to the entry.
    aggregate(
      sequence(13, 0), 0,
      (n, bit) -> if(
        get(marks, n + (1 << bit) - 1) <= struct(measure, value, customer_id), n + (1 << bit), n
      )
    ) AS block
  FROM (SELECT *, (SELECT * FROM marks) AS marks FROM entries)
),
block_starts AS (
  SELECT
    measure, block, size,
    sum(size) OVER (PARTITION BY measure ORDER BY block) - size AS below,
    sum(size) OVER (PARTITION BY measure) AS n
  FROM (SELECT measure, block, count(*) AS size FROM blocked GROUP BY ALL)
),
-- Nine rows: where the first three quartiles of each measure end.
quartile_ends AS (
  SELECT measure, block, quartile, n DIV 4 * quartile + least(n % 4, quartile) - below AS place
  FROM block_starts LATERAL VIEW explode(array(1, 2, 3)) AS quartile
  WHERE n DIV 4 * quartile + least(n % 4, quartile) - below BETWEEN 1 AND size
),
cuts AS (
  SELECT collect_list(struct(measure, value, customer_id))
  FROM (
    SELECT /*+ BROADCAST(quartile_ends) */
      *, row_number() OVER (PARTITION BY measure, quartile ORDER BY value, customer_id) AS position
    FROM blocked JOIN quartile_ends USING (measure, block)
  )
  WHERE position = place
),
quartiles AS (
  SELECT
    *,
    transform(merits, (value, measure) -> 1L + size(filter(
      cuts, cut -> cut.measure = measure AND cut < struct(measure, value, customer_id)
    ))) AS scores
  FROM (SELECT *, (SELECT * FROM cuts) AS cuts FROM measured)
),
scored AS (
  SELECT
    customer_id, name, region, segment,
    bigint(-merits[0]) AS recency_days, orders AS frequency, merits[2] AS monetary,
    scores[0] AS r_score, scores[1] AS f_score, scores[2] AS m_score
  FROM quartiles
)
SELECT
  customer_id, name, region, segment, recency_days, frequency, monetary,
  r_score, f_score, m_score, r_score + f_score + m_score AS rfm_total,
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
FROM scored
