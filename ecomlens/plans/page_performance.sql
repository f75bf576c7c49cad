-- Sessions, page views and add-to-cart sessions per page and product attributes (item_sku).
WITH e AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date, user_pseudo_id, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid, user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_id,
         event_timestamp, event_name,
         list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id, list_filter(event_params, lambda p: p.key = 'priority_region')[1].value.string_value AS priority_region,
         list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location, list_filter(event_params, lambda p: p.key = 'page_title')[1].value.string_value AS page_title,
         regexp_extract(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '^[^?#]*', 0) AS base,
         it.item_id AS item_sku,
         CAST(list_filter(it.item_params, lambda p: p.key = 'item_sku')[1].value.int_value AS VARCHAR) AS item_sku_param,
         it.item_category AS product_class, it.item_variant AS super_class,
         list_filter(it.item_params, lambda p: p.key = 'line_of_business')[1].value.string_value AS line_of_business
  FROM ga_events LEFT JOIN LATERAL (SELECT unnest(items) AS it) ON true
  WHERE event_name IN ('page_view', 'screen_view', 'view_item', 'add_to_cart')
),
enriched AS (
  SELECT date, user_pseudo_id, session_id, event_timestamp, market_id, priority_region, page_location, page_title,
         MAX(item_sku) OVER w AS item_sku, MAX(item_sku_param) OVER w AS item_sku_param,
         MAX(product_class) OVER w AS product_class, MAX(super_class) OVER w AS super_class,
         MAX(line_of_business) OVER w AS line_of_business, event_name
  FROM e WINDOW w AS (PARTITION BY user_pseudo_id, sid, base)
),
carts AS (
  SELECT DISTINCT user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_id FROM ga_events WHERE event_name = 'add_to_cart'
),
pv AS (
  SELECT en.*, c.session_id IS NOT NULL AS carted
  FROM enriched en LEFT JOIN carts c ON en.session_id = c.session_id
  WHERE en.event_name IN ('page_view', 'screen_view')
),
agg AS (
  SELECT date, market_id, priority_region, line_of_business, item_sku AS item_sku, product_class, super_class,
         page_location, page_title,
         COUNT(DISTINCT session_id) AS total_sessions_on_page,
         COUNT(DISTINCT user_pseudo_id || CAST(event_timestamp AS VARCHAR)) AS total_page_views,
         COUNT(DISTINCT CASE WHEN carted THEN session_id END) AS sessions_that_added_to_cart
  FROM pv GROUP BY ALL
),
urls AS (SELECT DISTINCT page_location AS url FROM agg WHERE page_location IS NOT NULL),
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
SELECT a.date, a.market_id, a.priority_region, a.line_of_business, a.item_sku, a.product_class, a.super_class,
       c.PDP_Brand, coalesce(c.category_lookup, 'Other') AS category_lookup,
       coalesce(c.master_category, 'Non-Category Page') AS master_category,
       CASE WHEN a.page_location IS NULL THEN 'Other' ELSE c.page_type END AS page_type,
       a.page_location, a.page_title, a.total_sessions_on_page, a.total_page_views, a.sessions_that_added_to_cart
FROM agg a LEFT JOIN cls c ON c.url = a.page_location
