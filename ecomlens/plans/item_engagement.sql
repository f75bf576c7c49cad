-- Item views with dwell, info-link clicks and add-to-cart source, flagged on thresholds.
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
),
durations AS (
  SELECT date, session_id, it.item_name AS item_name, it.item_category AS item_category,
         CAST(SUM(dwell) AS BIGINT) AS duration_seconds
  FROM (SELECT date, session_id, dwell, unnest(items) AS it FROM vd)
  GROUP BY ALL
),
views AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date, list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id, user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_id, it.item_name AS item_name,
         it.item_category AS item_category
  FROM ga_events LEFT JOIN LATERAL (SELECT unnest(items) AS it) ON true
  WHERE event_name = 'view_item'
),
clicks AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date, user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_id, COUNT(*) AS n
  FROM ga_events
  WHERE len(list_filter(event_params, lambda p: p.key = 'link_classes')) > 0 AND list_filter(event_params, lambda p: p.key = 'link_classes')[1].value.string_value = 'info-link'
  GROUP BY ALL
),
carts AS (
  SELECT date, session_id, add_to_cart_type, item_name, item_category FROM (
    SELECT strptime(event_date, '%Y%m%d')::DATE AS date, user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_id, it.item_name AS item_name, it.item_category AS item_category,
           list_filter(it.item_params, lambda p: p.key = 'add_to_cart_type')[1].value.string_value AS add_to_cart_type
    FROM (SELECT *, unnest(items) AS it FROM ga_events))
  WHERE item_name IS NOT NULL AND item_category IS NOT NULL
    AND add_to_cart_type IN ('PDP', 'Search', 'my_account_orders', 'pcp', 'my_account_lists', 'quick_order',
                             'pdp_related', 'cms_product_carousel', 'product_recommendations')
)
SELECT v.date, v.market_id, v.item_name, v.item_category, c.add_to_cart_type, d.duration_seconds,
       CAST(coalesce(k.n, 0) AS BIGINT) AS info_link_clicks,
       CAST(CASE WHEN d.duration_seconds >= 10 AND coalesce(k.n, 0) >= 2 THEN 1 ELSE 0 END AS BIGINT) AS passed_filters_flag
FROM views v
LEFT JOIN durations d ON v.date = d.date AND v.session_id = d.session_id AND v.item_name = d.item_name
                     AND v.item_category = d.item_category
LEFT JOIN carts c ON v.date = c.date AND v.session_id = c.session_id AND v.item_name = c.item_name
                 AND v.item_category = c.item_category
LEFT JOIN clicks k ON v.date = k.date AND v.session_id = k.session_id
