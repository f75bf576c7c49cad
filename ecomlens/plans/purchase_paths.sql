-- Step sequences in at least one percent of sessions, grown from frequent shorter ones, with their purchase rate.
WITH RECURSIVE events AS (
  SELECT user_pseudo_id AS u, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid, event_timestamp AS ts, event_name AS step
  FROM ga_events
),
sessions AS (SELECT u, sid, min(ts) FILTER (step = 'purchase') AS bought FROM events WHERE u IS NOT NULL AND sid IS NOT NULL GROUP BY u, sid),
steps AS (
  SELECT DISTINCT u, sid, ts, step, bought IS NOT NULL AS buys
  FROM events JOIN sessions USING (u, sid)
  WHERE (bought IS NULL OR ts < bought) AND step IN ('view_item_list', 'view_search_results', 'view_item', 'add_to_cart', 'remove_from_cart', 'view_cart',
                                                     'begin_checkout', 'site_error', 'registration_step', 'login')
),
reached AS (
  SELECT * FROM (SELECT u, sid, buys, step, step AS path, min(ts) AS ts FROM steps GROUP BY u, sid, buys, step)
  QUALIFY 100 * count(*) OVER (PARTITION BY path) >= (SELECT count(*) FROM sessions)
  UNION ALL
  SELECT * FROM (SELECT r.u, r.sid, r.buys, s.step, r.path || ' > ' || s.step AS path, min(s.ts) AS ts
                 FROM reached r JOIN steps s ON r.u = s.u AND r.sid = s.sid AND s.ts > r.ts AND s.step <> r.step
                 GROUP BY r.u, r.sid, r.buys, s.step, r.path)
  QUALIFY 100 * count(*) OVER (PARTITION BY path) >= (SELECT count(*) FROM sessions)
)
SELECT path, count(*) AS sessions, count(*) FILTER (buys) AS buying_sessions, count(*) FILTER (buys) / count(*) AS purchase_rate,
       count(*) FILTER (buys) / count(*) / nullif((SELECT count(bought) / count(*) FROM sessions), 0) AS lift
FROM reached GROUP BY path
