-- One row per session with span, counts, landing page, market and funnel flags.
WITH e AS (
  SELECT user_pseudo_id, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id, event_timestamp, event_date, event_name,
         list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS url, list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id,
         CASE WHEN ecommerce.transaction_id <> '(not set)' THEN ecommerce.transaction_id END AS txn
  FROM ga_events
  WHERE user_pseudo_id IS NOT NULL AND list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NOT NULL
)
SELECT user_pseudo_id, ga_session_id, MIN(event_timestamp) AS start_ts, MAX(event_timestamp) AS end_ts,
       strptime(arg_min(event_date, (event_timestamp, event_date)), '%Y%m%d')::DATE AS start_date,
       COUNT(*) AS events,
       COUNT(*) FILTER (WHERE event_name IN ('page_view', 'screen_view')) AS page_views,
       arg_min_null(url, (event_timestamp, url IS NULL, url)) FILTER (WHERE event_name IN ('page_view', 'screen_view')) AS landing_page,
       MAX(market_id) AS market_id,
       bool_or(event_name = 'view_item') AS viewed_item,
       bool_or(event_name = 'add_to_cart') AS added_to_cart,
       bool_or(event_name = 'begin_checkout') AS began_checkout,
       COUNT(DISTINCT txn) AS transactions
FROM e GROUP BY user_pseudo_id, ga_session_id
