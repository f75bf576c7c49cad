-- Per day, the ten items added to cart in the most sessions.
WITH r AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date,
         user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS s,
         unnest(items) AS it
  FROM ga_events WHERE event_name = 'add_to_cart'
),
g AS (
  SELECT date, it.item_id AS item_id, COUNT(DISTINCT s) AS cart_sessions
  FROM r WHERE it.item_id IS NOT NULL GROUP BY ALL HAVING COUNT(DISTINCT s) > 0
),
k AS (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY cart_sessions DESC, item_id) AS INTEGER) AS item_rank,
         item_id, cart_sessions
  FROM g
)
SELECT * FROM k WHERE item_rank <= 10
