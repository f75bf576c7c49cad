-- Daily funnel of sessions that viewed a product-or-category-page (any host).
WITH e AS (
  SELECT shard_date AS date, user_pseudo_id AS u,
         u || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS s,
         list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS url,
         event_name,
         CASE WHEN ecommerce.transaction_id <> '(not set)' THEN ecommerce.transaction_id END AS txn
  FROM ga_events
  WHERE event_name IN ('page_view', 'screen_view', 'add_to_cart', 'view_cart', 'begin_checkout', 'purchase')
    
),
cohort AS (
  SELECT DISTINCT date, u, s FROM e
  WHERE event_name IN ('page_view', 'screen_view') AND coalesce((regexp_matches(url, '/categories/.*/.+') OR regexp_matches(url, '/categories/[^/]+/?(\?|$)')) AND NOT regexp_matches(url, '[?&]variationCode='), false)
),
outcomes AS (
  SELECT s,
         bool_or(event_name = 'view_cart') AS vc,
         bool_or(event_name = 'add_to_cart') AS atc,
         bool_or(event_name = 'begin_checkout') AS bc,
         COUNT(DISTINCT txn) AS t
  FROM e WHERE s IS NOT NULL GROUP BY s
)
SELECT date,
       COUNT(DISTINCT u) AS users_viewed_pdp,
       COUNT(DISTINCT c.s) AS sessions_viewed_pdp,
       COUNT(DISTINCT CASE WHEN vc THEN u END) AS users_with_view_cart,
       COUNT(DISTINCT CASE WHEN atc THEN u END) AS users_with_add_to_cart,
       COUNT(DISTINCT CASE WHEN bc THEN u END) AS users_with_begin_checkout,
       COUNT(DISTINCT CASE WHEN t > 0 THEN u END) AS users_with_transaction,
       CAST(coalesce(SUM(t), 0) AS BIGINT) AS total_transactions
FROM cohort c LEFT JOIN outcomes o ON c.s = o.s
GROUP BY date
