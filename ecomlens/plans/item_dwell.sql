-- Seconds from each item view to the session's next event, summed per day, session and item.
WITH ts AS (
  SELECT DISTINCT user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_id,
         event_timestamp
  FROM ga_events
),
nx AS (
  SELECT session_id, event_timestamp, lead(event_timestamp) OVER (PARTITION BY session_id ORDER BY event_timestamp) AS next_ts
  FROM ts WHERE session_id IS NOT NULL
),
v AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date,
         user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_id,
         event_timestamp, items
  FROM ga_events WHERE event_name = 'view_item'
),
vd AS (
  SELECT v.date, v.session_id, v.items,
         CAST(floor((nx.next_ts - v.event_timestamp) / 1000000) AS BIGINT) AS dwell
  FROM v JOIN nx USING (session_id, event_timestamp)
)
SELECT date, session_id, it.item_name, it.item_category, CAST(SUM(dwell) AS BIGINT) AS duration_seconds
FROM (SELECT date, session_id, dwell, unnest(items) AS it FROM vd)
GROUP BY ALL
