-- Sessions adding each item per day, market and allowed (lower-cased) source.
WITH e AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date,
         list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id,
         user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS s,
         unnest(items) AS it
  FROM ga_events WHERE event_name = 'add_to_cart'
),
r AS (
  SELECT DISTINCT date, market_id, it.item_category AS item_category, it.item_name AS item_name,
         lower(list_filter(it.item_params, lambda p: p.key = 'add_to_cart_type')[1].value.string_value) AS add_to_cart_type, s
  FROM e
)
SELECT date, market_id, item_category, item_name, add_to_cart_type, COUNT(*) AS sessions_add_to_cart
FROM r
WHERE add_to_cart_type IN ('pdp', 'quick_order', 'my_account_orders', 'search', 'my_account_lists', 'pcp',
                           'pdp_related', 'cms_product_carousel', 'product_recommendations')
GROUP BY ALL
