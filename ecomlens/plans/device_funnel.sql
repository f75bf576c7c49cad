-- Per day, device category and browser: users, sessions and users at each funnel step.
WITH e AS (
  SELECT shard_date AS date, device.category AS device_category, device.web_info.browser AS browser,
         user_pseudo_id AS u,
         user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS s,
         event_name,
         ecommerce.transaction_id IS NOT NULL AND ecommerce.transaction_id <> '(not set)' AS txn
  FROM ga_events
)
SELECT date, device_category, browser,
       COUNT(DISTINCT u) AS total_users,
       COUNT(DISTINCT s) AS sessions,
       COUNT(DISTINCT CASE WHEN event_name = 'view_item' THEN u END) AS view_item_users,
       COUNT(DISTINCT CASE WHEN event_name = 'add_to_cart' THEN u END) AS add_to_cart_users,
       COUNT(DISTINCT CASE WHEN event_name = 'begin_checkout' THEN u END) AS begin_checkout_users,
       COUNT(DISTINCT CASE WHEN txn THEN u END) AS purchase_users
FROM e
GROUP BY date, device_category, browser
