-- Daily share of add-to-cart item rows by cleaned source.
WITH r AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date, unnest(items) AS it
  FROM ga_events WHERE event_name = 'add_to_cart'
),
g AS (
  SELECT date,
         lower(regexp_replace(list_filter(it.item_params, lambda p: p.key = 'add_to_cart_type')[1].value.string_value, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS source,
         COUNT(*) AS item_rows, CAST(SUM(it.quantity) AS BIGINT) AS units
  FROM r GROUP BY ALL
)
SELECT date, source, item_rows, units, item_rows::DOUBLE / SUM(item_rows) OVER (PARTITION BY date) AS share
FROM g
