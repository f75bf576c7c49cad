-- Per day and page brand: page views, sessions and add-to-cart sessions.
WITH pr AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date, user_pseudo_id, event_timestamp, user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_id, list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS url
  FROM ga_events WHERE event_name IN ('page_view', 'screen_view')
),
carts AS (
  SELECT DISTINCT user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_id FROM ga_events WHERE event_name = 'add_to_cart'
),
urls AS (SELECT DISTINCT url FROM pr WHERE url IS NOT NULL),
brands AS (
  SELECT u.url, arg_min(r.brand, r.rule_order) AS brand
  FROM urls u JOIN brand_rules r ON regexp_matches(u.url, '(?i)/categories/.*/' || r.token)
  GROUP BY u.url
),
cls AS (
  SELECT u.url,
         coalesce(b.brand, CASE WHEN regexp_matches(u.url, '(?i)/categories/.+/.+') THEN 'Non-Brand' END) AS PDP_Brand,
         CASE WHEN NOT contains(u.url, '/categories/') THEN 'Other' ELSE coalesce(c.category_label, 'Other') END AS category_lookup,
         CASE WHEN NOT contains(u.url, '/categories/') THEN 'Non-Category Page'
              ELSE coalesce(c.master_category, 'Other Category') END AS master_category,
         CASE WHEN regexp_matches(u.url, '/categories/[^/]+/?$') THEN 'category'
              WHEN regexp_matches(u.url, '/categories/.*/.*/?$') THEN nullif(regexp_extract(u.url, '/categories/.*/([^/]+)/?$', 1), '')
              ELSE 'Other' END AS page_type
  FROM urls u
  LEFT JOIN brands b ON b.url = u.url
  LEFT JOIN category_slugs c ON c.slug = nullif(regexp_extract(u.url, '/categories/([^/]+)/', 1), '')
)
SELECT pr.date, c.PDP_Brand,
       COUNT(DISTINCT pr.user_pseudo_id || CAST(pr.event_timestamp AS VARCHAR)) AS page_views,
       COUNT(DISTINCT pr.session_id) AS sessions,
       COUNT(DISTINCT CASE WHEN k.session_id IS NOT NULL THEN pr.session_id END) AS cart_sessions
FROM pr LEFT JOIN cls c ON c.url = pr.url LEFT JOIN carts k ON k.session_id = pr.session_id
GROUP BY ALL
