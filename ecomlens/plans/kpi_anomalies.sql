-- Each market's metrics beside the median of the 28 days before, with days without rows as 0.
WITH rows AS (
  SELECT CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS date, upper(regexp_replace(list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS market_id,
         user_pseudo_id AS u, event_name AS name,
         len(list_filter(event_params, lambda p: p.key = 'error_id' AND p.value.string_value = 'checkout')) > 0 AS failed
  FROM ga_events
),
good AS (SELECT * FROM rows WHERE date IS NOT NULL AND market_id IS NOT NULL),
days AS (
  SELECT market_id, CAST(unnest(generate_series(min(date)::TIMESTAMP, (SELECT max(date) FROM good)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS date
  FROM good GROUP BY market_id
),
counts AS (
  SELECT d.date, d.market_id, count(DISTINCT u) AS total_users, count(DISTINCT u) FILTER (name = 'add_to_cart') AS add_to_cart_users,
         count(DISTINCT u) FILTER (name = 'purchase') AS purchase_users, count(DISTINCT u) FILTER (failed) AS users_with_error
  FROM days d LEFT JOIN good g USING (date, market_id) GROUP BY ALL
),
series AS (UNPIVOT counts ON total_users, add_to_cart_users, purchase_users, users_with_error INTO NAME metric VALUE value),
past AS (
  SELECT *, list(value) OVER (PARTITION BY market_id, metric ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS before FROM series
),
typical AS (SELECT *, list_median(before) AS expected FROM past WHERE len(before) >= 14),
spreads AS (SELECT *, greatest(list_median(list_transform(before, lambda v: abs(v - expected))), 1) AS spread FROM typical)
SELECT date, market_id, metric, value, expected, spread, abs(value - expected) > 5 * spread AS is_anomaly FROM spreads
