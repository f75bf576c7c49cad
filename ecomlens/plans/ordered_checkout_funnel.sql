-- Sessions passing view_item, add_to_cart, begin_checkout and purchase in time order.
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
),
s1 AS (SELECT u, sid, MIN(ts) AS t FROM e WHERE event_name = 'view_item' GROUP BY ALL),
s2 AS (SELECT e.u, e.sid, MIN(e.ts) AS t FROM e JOIN s1 ON e.u = s1.u AND e.sid = s1.sid
       WHERE e.event_name = 'add_to_cart' AND e.ts > s1.t GROUP BY ALL),
s3 AS (SELECT e.u, e.sid, MIN(e.ts) AS t FROM e JOIN s2 ON e.u = s2.u AND e.sid = s2.sid
       WHERE e.event_name = 'begin_checkout' AND e.ts > s2.t GROUP BY ALL),
s4 AS (SELECT e.u, e.sid, MIN(e.ts) AS t FROM e JOIN s3 ON e.u = s3.u AND e.sid = s3.sid
       WHERE e.event_name = 'purchase' AND e.ts > s3.t GROUP BY ALL)
SELECT start_date, market_id, COUNT(*) AS sessions,
       COUNT(s1.t) AS reached_view_item, COUNT(s2.t) AS reached_add_to_cart,
       COUNT(s3.t) AS reached_begin_checkout, COUNT(s4.t) AS reached_purchase
FROM sess
LEFT JOIN s1 USING (u, sid) LEFT JOIN s2 USING (u, sid) LEFT JOIN s3 USING (u, sid) LEFT JOIN s4 USING (u, sid)
GROUP BY ALL
