-- Per day and market of a session's first search for a term: searching sessions and users,
-- and sessions with an add-to-cart or a valid purchase strictly after that first search.
WITH s AS (
  SELECT user_pseudo_id AS u,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         event_timestamp AS ts,
         try_strptime(event_date, '%Y%m%d')::DATE AS date,
         upper(regexp_replace(list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value,
                              '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS market_id,
         lower(regexp_replace(list_filter(event_params, lambda p: p.key = 'search_term')[1].value.string_value,
                              '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS term
  FROM ga_events
  WHERE event_name = 'view_search_results'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY u, sid, term
                               ORDER BY ts NULLS FIRST, date NULLS FIRST, market_id NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY u, sid, term) AS n
  FROM s
  WHERE u IS NOT NULL AND sid IS NOT NULL AND term IS NOT NULL AND term <> ''
),
anchor AS (SELECT u, sid, term, ts, date, market_id, n FROM ranked WHERE rn = 1),
later AS (
  SELECT a.*,
         EXISTS (SELECT 1 FROM ga_events e
                 WHERE e.event_name = 'add_to_cart' AND e.user_pseudo_id = a.u
                   AND list_filter(e.event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value = a.sid
                   AND e.event_timestamp > a.ts) AS cart_after,
         EXISTS (SELECT 1 FROM ga_events e
                 WHERE e.event_name = 'purchase' AND e.user_pseudo_id = a.u
                   AND e.ecommerce.transaction_id IS NOT NULL AND e.ecommerce.transaction_id <> '(not set)'
                   AND list_filter(e.event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value = a.sid
                   AND e.event_timestamp > a.ts) AS buy_after
  FROM anchor a
)
SELECT date, market_id, term AS search_term,
       count(*) AS search_sessions,
       count(DISTINCT u) AS search_users,
       sum(n) AS searches,
       count(*) FILTER (WHERE cart_after) AS sessions_with_add_to_cart_after,
       count(*) FILTER (WHERE buy_after) AS sessions_with_purchase_after,
       (count(*) FILTER (WHERE cart_after))::DOUBLE / count(*) AS search_to_cart_rate,
       (count(*) FILTER (WHERE buy_after))::DOUBLE / count(*) AS search_to_purchase_rate
FROM later
GROUP BY ALL
