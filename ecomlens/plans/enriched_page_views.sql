-- Page and screen views with product fields spread within (user, session number, base URL).
WITH e AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date, user_pseudo_id, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid, user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_id,
         event_timestamp, event_name,
         list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id, list_filter(event_params, lambda p: p.key = 'priority_region')[1].value.string_value AS priority_region,
         list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location, list_filter(event_params, lambda p: p.key = 'page_title')[1].value.string_value AS page_title,
         regexp_extract(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '^[^?#]*', 0) AS base,
         it.item_id AS item_sku,
         CAST(list_filter(it.item_params, lambda p: p.key = 'item_sku')[1].value.int_value AS VARCHAR) AS item_sku_param,
         it.item_category AS product_class, it.item_variant AS super_class,
         list_filter(it.item_params, lambda p: p.key = 'line_of_business')[1].value.string_value AS line_of_business
  FROM ga_events LEFT JOIN LATERAL (SELECT unnest(items) AS it) ON true
  WHERE event_name IN ('page_view', 'screen_view', 'view_item', 'add_to_cart')
),
enriched AS (
  SELECT date, user_pseudo_id, session_id, event_timestamp, market_id, priority_region, page_location, page_title,
         MAX(item_sku) OVER w AS item_sku, MAX(item_sku_param) OVER w AS item_sku_param,
         MAX(product_class) OVER w AS product_class, MAX(super_class) OVER w AS super_class,
         MAX(line_of_business) OVER w AS line_of_business, event_name
  FROM e WINDOW w AS (PARTITION BY user_pseudo_id, sid, base)
)
SELECT date, user_pseudo_id, session_id, event_timestamp, market_id, priority_region, page_location, page_title,
       item_sku, item_sku_param, product_class, super_class, line_of_business
FROM enriched WHERE event_name IN ('page_view', 'screen_view')
