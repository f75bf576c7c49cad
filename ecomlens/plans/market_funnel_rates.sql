-- Market funnel with each stage's share of the day's market users.
WITH e AS (
  SELECT shard_date AS date,
         list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id,
         user_pseudo_id AS u, event_name
  FROM ga_events
),
f AS (
  SELECT date, market_id,
         COUNT(DISTINCT u) AS total_users,
         COUNT(DISTINCT CASE WHEN event_name = 'view_item_list' THEN u END) AS view_item_list_users,
         COUNT(DISTINCT CASE WHEN event_name = 'view_item' THEN u END) AS view_item_users,
         COUNT(DISTINCT CASE WHEN event_name = 'add_to_cart' THEN u END) AS add_to_cart_users,
         COUNT(DISTINCT CASE WHEN event_name = 'purchase' THEN u END) AS purchase_users
  FROM e
  WHERE market_id IS NOT NULL
  GROUP BY date, market_id
  HAVING bool_or(event_name IN ('view_item_list', 'view_item', 'add_to_cart', 'purchase'))
)
SELECT *,
       view_item_list_users::DOUBLE / nullif(total_users, 0) AS view_item_list_rate,
       view_item_users::DOUBLE / nullif(total_users, 0) AS view_item_rate,
       add_to_cart_users::DOUBLE / nullif(total_users, 0) AS add_to_cart_rate,
       purchase_users::DOUBLE / nullif(total_users, 0) AS purchase_rate
FROM f
