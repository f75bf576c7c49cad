-- Credits of each order's touches within 30 days, by last, first and equal share.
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
sessions AS (
  SELECT user_pseudo_id AS u, user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS sid, min(event_timestamp) AS start
  FROM ga_events GROUP BY 1, 2 HAVING sid IS NOT NULL
),
arrivals AS (
  SELECT session_id, source_id, lower(nullif(regexp_replace(utm_source, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '')) AS s, lower(nullif(regexp_replace(utm_medium, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '')) AS m, lower(nullif(regexp_replace(utm_campaign, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '')) AS c
  FROM session_sources
),
channels AS (
  SELECT session_id, s, m, c FROM arrivals WHERE s IS NOT NULL AND session_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY source_id DESC) = 1
),
touches AS (
  SELECT o.id, o.day, o.rev, h.s, h.m, h.c,
         row_number() OVER (PARTITION BY o.id ORDER BY x.start DESC, x.sid) = 1 AS last,
         row_number() OVER (PARTITION BY o.id ORDER BY x.start, x.sid) = 1 AS first,
         1.0::DOUBLE / count(*) OVER (PARTITION BY o.id) AS share
  FROM orders o JOIN sessions x ON x.u = o.u AND x.start BETWEEN o.first_ts - 30 * 86400000000 AND o.first_ts
  JOIN channels h ON h.session_id = x.sid
),
every AS (
  SELECT * FROM touches
  UNION ALL
  SELECT id, day, rev, NULL, NULL, NULL, true, true, 1 FROM orders WHERE id NOT IN (SELECT id FROM touches)
)
SELECT day AS order_date, s AS utm_source, m AS utm_medium, c AS utm_campaign,
       CAST(sum(last::INT) AS BIGINT) AS last_orders, sum(last::INT * rev) AS last_revenue,
       CAST(sum(first::INT) AS BIGINT) AS first_orders, sum(first::INT * rev) AS first_revenue,
       sum(share) AS linear_orders, sum(share * rev) AS linear_revenue
FROM every GROUP BY ALL
