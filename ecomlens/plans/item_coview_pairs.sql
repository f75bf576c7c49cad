-- Pairs of items viewed in at least two common sessions.
WITH s AS (
  SELECT DISTINCT user_pseudo_id AS u, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid, it.item_id AS item
  FROM (SELECT user_pseudo_id, event_params, unnest(items) AS it FROM ga_events WHERE event_name = 'view_item')
  WHERE user_pseudo_id IS NOT NULL AND list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NOT NULL AND it.item_id IS NOT NULL
)
SELECT a.item AS item_a, b.item AS item_b, COUNT(*) AS sessions
FROM s a JOIN s b ON a.u = b.u AND a.sid = b.sid AND a.item < b.item
GROUP BY ALL HAVING COUNT(*) >= 2
