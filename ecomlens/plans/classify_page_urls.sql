-- Brand, category label, division and page type of every distinct page URL.
WITH urls AS (
  SELECT DISTINCT list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS url FROM ga_events WHERE list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value IS NOT NULL
),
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
SELECT url AS page_location, PDP_Brand, category_lookup, master_category, page_type FROM cls
