-- Site segments visited by each session-day on shop.example.com.
WITH e AS (
  SELECT shard_date AS date, user_pseudo_id, user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_id, event_name, coalesce(CASE WHEN regexp_matches(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, 'https?://[^/]+([^?#]*)') THEN regexp_extract(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, 'https?://[^/]+([^?#]*)', 1) END, '/') AS path
  FROM ga_events WHERE device.web_info.hostname = 'shop.example.com'
),
f AS (
  SELECT date, user_pseudo_id, session_id,
         bool_or(event_name = 'view_search_results' OR contains(path, '/search/')) AS s2,
         bool_or(regexp_matches(path, '^(.*/)?categories/[^/]+/$')) AS s3,
         bool_or(regexp_matches(path, '^(.*/)?categories/[^/]+/[^/]+/?$') OR contains(path, '/Addons/')) AS s4,
         bool_or(contains(path, '/cart/')) AS s5,
         bool_or(contains(path, '/my-account/')) AS s6
  FROM e GROUP BY ALL
)
SELECT * FROM (
  SELECT date, user_pseudo_id, session_id, '1. Overall' AS Segment FROM f
  UNION ALL SELECT date, user_pseudo_id, session_id, '2. Search' AS Segment FROM f WHERE s2
  UNION ALL SELECT date, user_pseudo_id, session_id, '3. PCP' AS Segment FROM f WHERE s3
  UNION ALL SELECT date, user_pseudo_id, session_id, '4. Product' AS Segment FROM f WHERE s4
  UNION ALL SELECT date, user_pseudo_id, session_id, '5. Cart' AS Segment FROM f WHERE s5
  UNION ALL SELECT date, user_pseudo_id, session_id, '6. My Account' AS Segment FROM f WHERE s6
)
