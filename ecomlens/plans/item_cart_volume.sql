-- Per day, market, item and source: units and item rows over all events with items.
WITH e AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date,
         list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id, unnest(items) AS it
  FROM ga_events
)
SELECT date, market_id, it.item_name, it.item_category,
       list_filter(it.item_params, lambda p: p.key = 'add_to_cart_type')[1].value.string_value AS add_to_cart_type,
       CAST(SUM(it.quantity) AS BIGINT) AS item_add_to_cart, COUNT(*) AS add_to_cart_events
FROM e GROUP BY ALL
