-- One row per item carrying a name, a category and an add-to-cart source.
WITH e AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date,
         user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_id,
         unnest(items) AS it
  FROM ga_events
)
SELECT date, session_id,
       list_filter(it.item_params, lambda p: p.key = 'add_to_cart_type')[1].value.string_value AS add_to_cart_type,
       it.item_name, it.item_category
FROM e
WHERE it.item_name IS NOT NULL AND it.item_category IS NOT NULL
  AND list_filter(it.item_params, lambda p: p.key = 'add_to_cart_type')[1].value.string_value IS NOT NULL
