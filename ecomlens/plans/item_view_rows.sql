-- One row per item of each item-view event; one NULL-item row for an empty array.
SELECT strptime(event_date, '%Y%m%d')::DATE AS date,
       list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id,
       user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_id,
       it.item_name, it.item_category
FROM ga_events LEFT JOIN LATERAL (SELECT unnest(items) AS it) ON true
WHERE event_name = 'view_item'
