-- Cart sessions without a usable transaction, per session start day and market.
WITH e AS (
  SELECT user_pseudo_id AS u, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid, event_timestamp AS ts, event_date, event_name,
         list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id, ecommerce.transaction_id AS txn
  FROM ga_events
  WHERE user_pseudo_id IS NOT NULL AND list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NOT NULL
),
sess AS (
  SELECT u, sid, strptime(arg_min(event_date, (ts, event_date)), '%Y%m%d')::DATE AS start_date,
         MAX(market_id) AS market_id,
         bool_or(event_name = 'add_to_cart') AS cart,
         bool_or(txn IS NOT NULL AND txn <> '(not set)') AS converted
  FROM e GROUP BY u, sid
)
SELECT start_date, market_id, COUNT(*) AS cart_sessions, COUNT(*) FILTER (WHERE NOT converted) AS abandoned_sessions,
       (COUNT(*) FILTER (WHERE NOT converted))::DOUBLE / COUNT(*) AS abandonment_rate
FROM sess WHERE cart GROUP BY ALL
