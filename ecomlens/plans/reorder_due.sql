-- Items that buyers ordered, with the median days between orders of the item and whether they have passed.
WITH purchases AS (
  SELECT user_pseudo_id AS u, ecommerce.transaction_id AS id, event_timestamp AS ts, items
  FROM ga_events
  WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL AND ecommerce.transaction_id <> '(not set)'
),
times AS (SELECT u, id, min(ts) AS ts FROM purchases GROUP BY u, id),
held AS (SELECT DISTINCT u, id, i.item_id AS item FROM (SELECT u, id, unnest(items) AS i FROM purchases) WHERE i.item_id IS NOT NULL),
ordered AS (SELECT u, item, ts, ts - lag(ts) OVER (PARTITION BY u, item ORDER BY ts) AS gap FROM held JOIN times USING (u, id)),
usual AS (SELECT item, median(gap) AS gap FROM ordered GROUP BY item HAVING count(gap) >= 3),
buyers AS (SELECT u, item, count(*) AS orders, max(ts) AS last_ts FROM ordered GROUP BY u, item),
known AS (SELECT buyers.*, coalesce(usual.gap, (SELECT median(gap) FROM ordered)) AS gap FROM buyers LEFT JOIN usual USING (item))
SELECT u AS user_pseudo_id, item AS item_id, orders, last_ts AS last_order_ts, gap / 86400000000 AS usual_days,
       coalesce((SELECT max(event_timestamp) FROM ga_events) - last_ts >= gap, false) AS is_due
FROM known
