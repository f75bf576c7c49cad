-- Daily KPIs of users who searched on shop.example.com that day.
WITH e AS (
  SELECT shard_date AS event_date, user_pseudo_id AS u,
         u || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS s,
         event_name,
         ecommerce.transaction_id AS txn
  FROM ga_events
  WHERE device.web_info.hostname = 'shop.example.com'
),
searchers AS (
  SELECT DISTINCT event_date, u FROM e WHERE event_name = 'view_search_results' AND u IS NOT NULL
)
SELECT e.event_date,
       COUNT(DISTINCT e.u) AS total_users,
       COUNT(DISTINCT s) AS sessions,
       COUNT(DISTINCT CASE WHEN event_name = 'add_to_cart' THEN e.u END) AS users_with_add_to_cart,
       COUNT(DISTINCT CASE WHEN event_name = 'view_cart' THEN e.u END) AS users_with_view_cart,
       COUNT(DISTINCT CASE WHEN event_name = 'begin_checkout' THEN e.u END) AS users_with_begin_checkout,
       COUNT(DISTINCT CASE WHEN txn IS NOT NULL AND txn <> '(not set)' THEN e.u END) AS users_with_transaction
FROM e JOIN searchers USING (event_date, u)
GROUP BY e.event_date
