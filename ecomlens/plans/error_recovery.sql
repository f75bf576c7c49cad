-- Users by day and market of their first checkout error, and those who bought later.
WITH e AS (
  SELECT user_pseudo_id AS u, event_timestamp AS ts, event_date, event_name,
         list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id,
         coalesce(list_has_any(list_transform(list_filter(event_params, lambda p: p.key = 'error_id'),
                                              lambda p: p.value.string_value), ['checkout']), false) AS is_err
  FROM ga_events
),
ranked AS (
  SELECT u, ts, event_date, market_id,
         row_number() OVER (PARTITION BY u ORDER BY ts, event_date, market_id NULLS FIRST) AS rn
  FROM e WHERE is_err
),
firsts AS (SELECT * FROM ranked WHERE rn = 1),
lastp AS (SELECT u, MAX(ts) AS last_purchase_ts FROM e WHERE event_name = 'purchase' GROUP BY u),
state AS (
  SELECT f.u, f.ts AS first_error_ts, strptime(f.event_date, '%Y%m%d')::DATE AS first_error_date, f.market_id,
         l.last_purchase_ts, coalesce(l.last_purchase_ts > f.ts, false) AS recovered
  FROM firsts f LEFT JOIN lastp l ON f.u IS NOT DISTINCT FROM l.u
)
SELECT first_error_date, market_id,
       COUNT(u) AS total_users_with_error,
       COUNT(*) FILTER (WHERE u IS NOT NULL AND recovered) AS recovered_users
FROM state GROUP BY first_error_date, market_id
