-- One record per item id: the most frequent value of each attribute and the latest price.
WITH elements AS (
  SELECT event_timestamp AS ts, nullif(regexp_replace(i.item_id, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '') AS id, i, i.price AS price,
         list_filter(i.item_params, lambda p: p.key = 'item_sku')[1].value AS sku,
         list_filter(i.item_params, lambda p: p.key = 'line_of_business')[1].value.string_value AS line
  FROM (SELECT event_timestamp, unnest(items) AS i FROM ga_events)
),
attributes AS (
  SELECT id, unnest(['name', 'brand', 'category', 'variant', 'line', 'sku']) AS field,
         unnest([i.item_name, i.item_brand, i.item_category, i.item_variant, line, coalesce(CAST(sku.int_value AS VARCHAR), sku.string_value)]) AS raw
  FROM elements
),
cleaned AS (SELECT id, field, nullif(regexp_replace(raw, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '') AS v FROM attributes),
typed AS (
  SELECT id, field, CASE WHEN field = 'sku' AND regexp_full_match(v, '-?[0-9]{1,19}') THEN CAST(v AS BIGINT) END AS number, CASE WHEN field <> 'sku' THEN v END AS text
  FROM cleaned
),
counted AS (SELECT id, field, number, text, count(*) AS n FROM typed WHERE number IS NOT NULL OR text IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id, field ORDER BY n DESC, number, text) AS place FROM counted),
usual AS (
  SELECT id, max(text) FILTER (field = 'name' AND place = 1) AS name, max(text) FILTER (field = 'brand' AND place = 1) AS brand,
         max(text) FILTER (field = 'category' AND place = 1) AS category, max(text) FILTER (field = 'variant' AND place = 1) AS variant,
         max(text) FILTER (field = 'line' AND place = 1) AS line, max(number) FILTER (place = 1) AS sku, count(*) FILTER (field = 'name') AS spellings
  FROM ranked GROUP BY id
),
products AS (
  SELECT id, min(ts) AS first_ts, max(ts) AS last_ts, max({'ts': ts, 'price': price}) FILTER (price > 0 AND isfinite(price)) AS priced
  FROM elements WHERE id IS NOT NULL GROUP BY id
)
SELECT id AS item_id, name AS item_name, brand AS item_brand, category AS item_category, variant AS item_variant, line AS line_of_business, sku AS item_sku,
       priced.price AS price, coalesce(spellings, 0) AS name_spellings, first_ts AS first_seen_ts, last_ts AS last_seen_ts
FROM products LEFT JOIN usual USING (id)
