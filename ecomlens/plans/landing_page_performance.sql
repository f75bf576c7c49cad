-- Per landing day and landing base URL: sessions, bounces, cart and purchase sessions.
WITH e AS (
  SELECT user_pseudo_id AS u,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         event_name, event_timestamp AS ts,
         try_strptime(event_date, '%Y%m%d')::DATE AS date,
         list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS url,
         regexp_extract(url, '^[^?#]*') AS base,
         ecommerce.transaction_id IS NOT NULL AND ecommerce.transaction_id <> '(not set)' AS txn
  FROM ga_events
),
s AS (
  SELECT u, sid,
         count(DISTINCT {'t': ts, 'u': url}) FILTER (WHERE event_name = 'page_view') AS page_views,
         bool_or(event_name = 'add_to_cart') AS cart,
         bool_or(txn) AS buy
  FROM e WHERE u IS NOT NULL AND sid IS NOT NULL GROUP BY u, sid
),
first_view AS (
  SELECT u, sid, date, base,
         row_number() OVER (PARTITION BY u, sid ORDER BY ts NULLS FIRST, date NULLS FIRST, base) AS rn
  FROM e
  WHERE u IS NOT NULL AND sid IS NOT NULL AND event_name = 'page_view' AND base IS NOT NULL
)
SELECT f.date, f.base AS landing_page,
       count(*) AS sessions,
       count(*) FILTER (WHERE s.page_views = 1) AS bounced_sessions,
       count(*) FILTER (WHERE s.cart) AS add_to_cart_sessions,
       count(*) FILTER (WHERE s.buy) AS purchase_sessions,
       (count(*) FILTER (WHERE s.page_views = 1))::DOUBLE / count(*) AS bounce_rate,
       (count(*) FILTER (WHERE s.buy))::DOUBLE / count(*) AS purchase_rate
FROM first_view f JOIN s USING (u, sid)
WHERE f.rn = 1
GROUP BY f.date, f.base
