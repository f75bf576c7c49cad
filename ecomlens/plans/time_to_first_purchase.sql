-- Per buying user: first activity, first valid purchase and the time between them.
WITH e AS (
  SELECT user_pseudo_id AS u, event_timestamp AS ts, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL AND ecommerce.transaction_id <> '(not set)' AS buy
  FROM ga_events WHERE user_pseudo_id IS NOT NULL
),
u AS (
  SELECT u, MIN(ts) AS first_seen_ts, MIN(ts) FILTER (WHERE buy) AS first_purchase_ts FROM e GROUP BY u
)
SELECT u.u AS user_pseudo_id, first_seen_ts, first_purchase_ts,
       CAST(floor((first_purchase_ts - first_seen_ts) / 1000000) AS BIGINT) AS seconds_to_purchase,
       (SELECT COUNT(DISTINCT sid) FROM e WHERE e.u = u.u AND e.ts <= u.first_purchase_ts) AS sessions_before_purchase
FROM u WHERE first_purchase_ts IS NOT NULL
