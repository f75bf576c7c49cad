-- Active, new, returned and lapsed users per day and market, from each user's days compared with every date.
WITH active AS (
  SELECT DISTINCT user_pseudo_id AS u, shard_date AS d,
         nullif(upper(regexp_replace(list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')), '') AS m
  FROM ga_events
  WHERE event_name IN ('user_engagement', 'session_start') AND user_pseudo_id IS NOT NULL
),
seen AS (
  SELECT u, d, m FROM active WHERE m IS NOT NULL
  UNION
  SELECT u, d, NULL FROM active
),
dates AS (
  SELECT m, CAST(unnest(generate_series(min(d), (SELECT max(d) FROM seen), INTERVAL 1 DAY)) AS DATE) AS date FROM seen GROUP BY m
),
users AS (
  SELECT date, dates.m, u, max(d) AS latest, min(d) AS earliest, max(d) FILTER (d < date) AS previous
  FROM dates JOIN seen ON dates.m IS NOT DISTINCT FROM seen.m AND d <= date
  GROUP BY date, dates.m, u
)
SELECT date, m AS market_id, count(*) FILTER (latest = date) AS active_1d, count(*) FILTER (date - latest < 7) AS active_7d,
       count(*) FILTER (date - latest < 28) AS active_28d, count(*) FILTER (earliest = date) AS new_users,
       count(*) FILTER (latest = date AND date - previous > 28) AS returned_users, count(*) FILTER (date - latest = 28) AS lapsed_users
FROM users
GROUP BY date, m
