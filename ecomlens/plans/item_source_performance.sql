-- Item totals beside add-to-cart sessions per allowed source, after cleaning keys.
WITH e AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date,
         list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id,
         user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS s,
         event_name, unnest(items) AS it
  FROM ga_events WHERE event_name IN ('view_item', 'purchase')
),
b0 AS (
  SELECT date, market_id, it.item_category AS item_category, it.item_name AS item_name,
       COUNT(DISTINCT CASE WHEN event_name = 'view_item' THEN s END) AS view_item_sessions,
       COUNT(DISTINCT CASE WHEN event_name = 'purchase' THEN s END) AS sessions_purchase,
       CAST(coalesce(SUM(CASE WHEN event_name = 'purchase'
                              THEN CAST(it.price AS DECIMAL(38, 9)) * CAST(it.quantity AS DECIMAL(38, 0)) END), 0) AS DOUBLE) AS item_revenue
FROM e GROUP BY ALL
),
e2 AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date,
         list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id,
         user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS s,
         unnest(items) AS it
  FROM ga_events WHERE event_name = 'add_to_cart'
),
r AS (
  SELECT DISTINCT date, market_id, it.item_category AS item_category, it.item_name AS item_name,
         lower(list_filter(it.item_params, lambda p: p.key = 'add_to_cart_type')[1].value.string_value) AS add_to_cart_type, s
  FROM e2
),
a0 AS (
  SELECT date, market_id, item_category, item_name, add_to_cart_type, COUNT(*) AS sessions_add_to_cart
  FROM r
  WHERE add_to_cart_type IN ('pdp', 'quick_order', 'my_account_orders', 'search', 'my_account_lists', 'pcp',
                             'pdp_related', 'cms_product_carousel', 'product_recommendations')
  GROUP BY ALL
),
a AS (
  SELECT date, upper(regexp_replace(market_id, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS market_id, upper(regexp_replace(item_category, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS item_category,
         upper(regexp_replace(item_name, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS item_name, lower(regexp_replace(add_to_cart_type, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS add_to_cart_type,
         SUM(coalesce(sessions_add_to_cart, 0)) AS sessions_add_to_cart
  FROM a0 GROUP BY ALL
),
b AS (
  SELECT date, upper(regexp_replace(market_id, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS market_id, upper(regexp_replace(item_category, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS item_category,
         upper(regexp_replace(item_name, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS item_name,
         SUM(coalesce(view_item_sessions, 0)) AS view_item_sessions,
         SUM(coalesce(sessions_purchase, 0)) AS sessions_purchase,
         SUM(coalesce(CAST(item_revenue AS DECIMAL(38, 9)), 0)) AS item_revenue
  FROM b0 GROUP BY ALL
)
SELECT b.date, b.market_id, a.add_to_cart_type, b.item_category, b.item_name,
       CAST(b.view_item_sessions AS BIGINT) AS view_item_sessions,
       CAST(coalesce(a.sessions_add_to_cart, 0) AS BIGINT) AS sessions_add_to_cart,
       CAST(b.sessions_purchase AS BIGINT) AS sessions_purchase, CAST(b.item_revenue AS DOUBLE) AS item_revenue
FROM b LEFT JOIN a ON a.date = b.date AND a.market_id = b.market_id AND a.item_category = b.item_category
                   AND a.item_name = b.item_name
