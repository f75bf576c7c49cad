-- Recency, frequency and value of each buyer's orders, scored by the share of buyers that are worse.
WITH purchases AS (
  SELECT ecommerce.transaction_id AS id, event_timestamp AS ts, user_pseudo_id AS u, list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS m,
         ecommerce.purchase_revenue AS rev
  FROM ga_events
  WHERE event_name = 'purchase' AND ecommerce.transaction_id <> '(not set)'
),
orders AS (
  SELECT id, u, m, ts AS first_ts, coalesce(rev, 0) AS rev, CAST(make_timestamp(ts - 18000000000) AS DATE) AS day
  FROM purchases
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts, rev DESC NULLS LAST, u NULLS LAST, m NULLS LAST) = 1
),
buyers AS (
  SELECT u, count(*) AS orders, round(sum(rev), 2) AS revenue, max(first_ts) AS last_ts FROM orders WHERE u IS NOT NULL GROUP BY u
)
SELECT u AS user_pseudo_id, orders, revenue, last_ts AS last_order_ts,
       CAST(((SELECT max(event_timestamp) FROM ga_events) - last_ts) // 86400000000 AS INT) AS days_since_order,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_ts) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INT) AS value_score
FROM buyers
