-- Revenue of purchase rows by each definition beside that of orders counted once.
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
sums AS (
  SELECT CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS date, list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id, 1 AS n,
         ecommerce.purchase_revenue AS e, list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value AS p,
         list_sum(list_transform(items, lambda i: coalesce(i.price * i.quantity, 0))) AS i,
         CASE WHEN ecommerce.transaction_id IS NULL OR ecommerce.transaction_id = '(not set)' THEN ecommerce.purchase_revenue END AS x,
         0 AS o, 0 AS r
  FROM ga_events WHERE event_name = 'purchase'
  UNION ALL
  SELECT day, m, 0, 0, 0, 0, 0, 1, rev FROM orders
)
SELECT date, market_id, CAST(sum(n) AS BIGINT) AS purchase_rows, coalesce(sum(e), 0) AS ecommerce_revenue, coalesce(sum(p), 0) AS parameter_revenue,
       coalesce(sum(i), 0) AS item_revenue, coalesce(sum(x), 0) AS unidentified_revenue, CAST(sum(o) AS BIGINT) AS orders, coalesce(sum(r), 0) AS order_revenue
FROM sums GROUP BY ALL
