-- One row per item of each event with event context and typed item parameters.
SELECT shard_date, event_date, event_timestamp, event_name, user_pseudo_id, user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_id,
       list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id, CAST(i - 1 AS INTEGER) AS item_index,
       items[i].item_id AS item_id, items[i].item_name AS item_name, items[i].item_category AS item_category,
       items[i].item_variant AS item_variant, items[i].price AS price, items[i].quantity AS quantity,
       list_filter(items[i].item_params, lambda p: p.key = 'item_sku')[1].value.int_value AS item_sku,
       list_filter(items[i].item_params, lambda p: p.key = 'line_of_business')[1].value.string_value AS line_of_business,
       list_filter(items[i].item_params, lambda p: p.key = 'add_to_cart_type')[1].value.string_value AS add_to_cart_type
FROM ga_events, range(1, len(items) + 1) AS r(i)
