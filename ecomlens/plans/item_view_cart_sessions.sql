-- Per day, market, item and source: sessions adding and sessions viewing the item.
WITH e AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date,
         list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id,
         user_pseudo_id || ':' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS s,
         event_name, unnest(items) AS it
  FROM ga_events
  WHERE event_name IN ('add_to_cart', 'view_item') AND list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NOT NULL
)
SELECT date, market_id, it.item_name, it.item_category,
       list_filter(it.item_params, lambda p: p.key = 'add_to_cart_type')[1].value.string_value AS add_to_cart_type,
       COUNT(DISTINCT CASE WHEN event_name = 'add_to_cart' THEN s END) AS sessions_add_to_cart,
       COUNT(DISTINCT CASE WHEN event_name = 'view_item' THEN s END) AS sessions_view_item
FROM e GROUP BY ALL
