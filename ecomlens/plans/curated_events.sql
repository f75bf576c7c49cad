-- Each event once, with clean text and one slot per value, without rows that precede their day.
WITH days AS (
  SELECT *, CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS day FROM ga_events
),
events AS (
  SELECT * EXCLUDE (shard_date), min(shard_date) AS shard FROM days WHERE day IS NOT NULL AND shard_date >= day GROUP BY ALL
)
SELECT day AS event_day, shard AS shard_date, event_timestamp, event_name, user_pseudo_id, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
       lower(nullif(regexp_replace(device.web_info.hostname, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '')) AS hostname, upper(nullif(regexp_replace(list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '')) AS market_id,
       nullif(regexp_replace(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '') AS page_location,
       coalesce(list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value, list_filter(event_params, lambda p: p.key = 'value')[1].value.float_value, list_filter(event_params, lambda p: p.key = 'value')[1].value.int_value) AS value_amount,
       nullif(nullif(regexp_replace(ecommerce.transaction_id, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ''), '(not set)') AS transaction_id, ecommerce.purchase_revenue AS purchase_revenue
FROM events
