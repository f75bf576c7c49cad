-- Daily KPIs on host shop.example.com over all shards.
WITH e AS (
  SELECT shard_date AS event_date, user_pseudo_id AS u,
         u || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS s,
         event_name,
         ecommerce.transaction_id AS txn
  FROM ga_events
  WHERE device.web_info.hostname = 'shop.example.com'
)
SELECT event_date,
       COUNT(DISTINCT u) AS total_users,
       COUNT(DISTINCT s) AS sessions,
       COUNT(DISTINCT CASE WHEN event_name = 'add_to_cart' THEN u END) AS users_with_add_to_cart,
       COUNT(DISTINCT CASE WHEN event_name = 'view_cart' THEN u END) AS users_with_view_cart,
       COUNT(DISTINCT CASE WHEN event_name = 'begin_checkout' THEN u END) AS users_with_begin_CheckOut,
       COUNT(DISTINCT CASE WHEN txn IS NOT NULL AND txn <> '(not set)' THEN u END) AS users_with_transaction
FROM e
GROUP BY event_date
